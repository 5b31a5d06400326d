"""Subject taxonomy: extraction from HTML pages and the stored JSON array files."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubgraph.sources import html_headings

# Executors may not have this package installed, so the parser travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[html_headings.__name__])

HEADINGS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)
TAXONOMY_ARRAY = T.ArrayType(
    T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType())])
)


def extract_headings(pages: DataFrame) -> DataFrame:
    """(page_id, fetched_at, position, code, name) for every subject heading of every page.

    Pages are parsed in parallel, one Arrow batch of pages per task.
    """
    return pages.select("page_id", "fetched_at", "html").mapInPandas(
        html_headings.headings_of_pages, HEADINGS_SCHEMA
    )


def extract_taxonomy(pages: DataFrame) -> DataFrame:
    """(page_id, position, code, name): the subjects of every page in document order."""
    return extract_headings(pages).select("page_id", "position", "code", "name")


def newest_page_rows(headings: DataFrame, pages: DataFrame) -> DataFrame:
    """The headings of the page with the greatest ``fetched_at`` (then ``page_id``), if it has any."""
    newest = pages.agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    return headings.join(F.broadcast(newest), "page_id", "left_semi")


def write_taxonomy(rows: DataFrame, path: str) -> None:
    """Store (code, name) rows as one JSON array in ``position`` order, in the new folder ``path``.

    The rows of one page form a single array, so they are gathered into one group. An
    existing folder is an error; readers take the newest folder written.
    """
    body = rows.agg(
        F.to_json(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "code", "name"))),
                lambda r: F.struct(r["code"].alias("code"), r["name"].alias("name")),
            )
        ).alias("value")
    )
    body.coalesce(1).write.text(path)


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stored taxonomy array as rows (position, code, name)."""
    body = spark.read.option("wholetext", True).text(path)
    return body.select(
        F.posexplode(F.from_json("value", TAXONOMY_ARRAY)).alias("pos", "entry")
    ).select((F.col("pos") + 1).cast("int").alias("position"), "entry.code", "entry.name")


def _parsed_body(body: F.Column) -> F.Column:
    """The body as an array of {code, name}, or null unless it is a JSON array of objects."""
    # Between brackets, the body must be the only element: anything behind it shows.
    only = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    value = F.when(F.size(only) == 1, F.get(only, F.lit(0)))
    elements = F.try_variant_get(value, "$", "array<variant>")
    all_objects = F.forall(elements, lambda element: F.schema_of_variant(element).startswith("OBJECT"))
    return F.when(F.coalesce(all_objects, F.lit(False)), F.from_json(F.to_json(value), TAXONOMY_ARRAY))


def read_taxonomy_files(files: DataFrame) -> DataFrame:
    """(file_id, position, code, name) for each element of each valid stored file.

    Invalid files give no rows; ``invalid_taxonomy_files`` reports them.
    """
    return files.select(
        "file_id", F.posexplode(_parsed_body(F.col("body"))).alias("pos", "entry")
    ).select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.code").alias("code"),
        F.col("entry.name").alias("name"),
    )


def invalid_taxonomy_files(files: DataFrame) -> DataFrame:
    """The stored files whose body is not a JSON array of objects."""
    return files.filter(_parsed_body(F.col("body")).isNull()).select("file_id", "saved_at")


def upsert_categories(rows: DataFrame, order_cols: list[str], old: DataFrame | None = None) -> DataFrame:
    """One row per code with the name of its last row by ``order_cols``; a null name wins too.

    Codes of ``old`` that the new rows do not mention keep their names. Grouping by code
    is partially aggregated, so a code repeated on every page costs one row per task.
    """
    latest = rows.filter(F.col("code").isNotNull()).groupBy("code").agg(
        F.max_by(F.struct("name"), F.struct(*order_cols))["name"].alias("name")
    )
    if old is None:
        return latest
    return old.join(latest, "code", "left_anti").select("code", "name").unionByName(latest)


def build_categories(pages: DataFrame) -> DataFrame:
    """Categories from all page snapshots in fetch order; the newest name wins per code."""
    return upsert_categories(extract_headings(pages), ["fetched_at", "page_id", "position"])


def categories_from_files(files: DataFrame) -> DataFrame:
    """Categories from the valid stored files, applied in save order, then file id."""
    rows = read_taxonomy_files(files).join(files.select("file_id", "saved_at"), "file_id")
    return upsert_categories(rows, ["saved_at", "file_id", "position"])
