"""The publication graph as six DataFrames, and the rules that build and merge it.

Records are applied in load order (``seq``). A record is *admitted* when at least one of
its category tokens is a known code; only admitted records create or update a
publication. A DOI's ``first_seq`` is its earliest admitted record, and a record is
*attachable* when its DOI has a ``first_seq`` no later than the record itself: such a
record links its authors and submitter even if it was not admitted.

Every table is built from set operations that give the same answer whether records are
loaded at once or merged batch by batch in load order. Joins on ``doi`` happen after
aggregation by ``doi`` (partial aggregation runs before the shuffle), so a DOI stamped
on a large share of all records costs one row per task, not one row per record.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubgraph.schemas import GRAPH_TABLES, PUBLICATION_PROPERTIES


@dataclass(frozen=True)
class Graph:
    categories: DataFrame
    publications: DataFrame
    persons: DataFrame
    is_in: DataFrame
    is_author: DataFrame
    submitted: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def empty_graph(spark) -> Graph:
    return Graph(**{name: spark.createDataFrame([], schema) for name, schema in GRAPH_TABLES.items()})


def known_category_tokens(processed: DataFrame, categories: DataFrame, *extra: str) -> DataFrame:
    """(seq, doi, code, *extra) for every distinct token of a record that is a known code.

    A record appears here exactly when it is admitted.
    """
    tokens = processed.select(
        "seq", "doi", *extra, F.explode(F.array_distinct("categories")).alias("code")
    )
    return tokens.join(categories.select("code"), "code", "left_semi")


def admitted_publication_rows(processed: DataFrame, categories: DataFrame) -> DataFrame:
    """Per DOI: properties of its last admitted record, that record's seq and the first one."""
    props = F.struct(*PUBLICATION_PROPERTIES).alias("props")
    rows = known_category_tokens(processed.select("seq", "doi", "categories", props), categories, "props")
    return rows.groupBy("doi").agg(
        F.max_by("props", "seq").alias("props"),
        F.max("seq").alias("seq"),
        F.min("seq").alias("first_seq"),
    )


def _publication_columns(df: DataFrame) -> DataFrame:
    return df.select("doi", *[F.col(f"props.{p}").alias(p) for p in PUBLICATION_PROPERTIES], "first_seq", "seq")


def upsert_publications(old: DataFrame | None, processed: DataFrame, categories: DataFrame) -> DataFrame:
    """Publications after applying ``processed``: the latest admitted record (by seq) wins.

    Its nulls erase older values; ``update_date`` plays no part in the choice.
    """
    new = _publication_columns(admitted_publication_rows(processed, categories))
    return new if old is None else latest_publications(old.unionByName(new))


def latest_publications(changes: DataFrame) -> DataFrame:
    """One row per DOI of several: the properties with the largest ``seq``, the smallest ``first_seq``."""
    latest = changes.groupBy("doi").agg(
        F.max_by(F.struct(*PUBLICATION_PROPERTIES), "seq").alias("props"),
        F.max("seq").alias("seq"),
        F.min("first_seq").alias("first_seq"),
    )
    return _publication_columns(latest)


def link_categories(processed: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (doi, code) over admitted records' known codes; edges of all versions accumulate."""
    return known_category_tokens(processed, categories).select("doi", "code").distinct()


def author_rows(processed: DataFrame) -> DataFrame:
    """(seq, position, doi, name, last_name): one row per author position of each record."""
    return processed.select(
        "seq", "doi", F.posexplode("authors").alias("pos", "author")
    ).select(
        "seq",
        (F.col("pos") + 1).cast("int").alias("position"),
        "doi",
        F.col("author.name").alias("name"),
        F.col("author.last_name").alias("last_name"),
    )


def _attached(rows: DataFrame, publications: DataFrame) -> DataFrame:
    """Distinct (name, last_name, doi) of rows whose latest seq per key reaches first_seq.

    The aggregation by (doi, person) runs before the join, so the join sees one row per
    edge candidate however many records repeat it.
    """
    latest = rows.groupBy("doi", "name", "last_name").agg(F.max("seq").alias("_last"))
    return (
        latest.join(publications.select("doi", "first_seq"), "doi")
        .filter(F.col("_last") >= F.col("first_seq"))
        .select("name", "last_name", "doi")
    )


def link_authors(processed: DataFrame, publications: DataFrame) -> DataFrame:
    """Authorship edges of attachable records; order and repeats are not kept."""
    rows = processed.select("seq", "doi", F.inline("authors"))
    return _attached(rows, publications)


def persons_of(is_author: DataFrame) -> DataFrame:
    """Every person is an author of at least one publication, so persons follow the edges."""
    return is_author.select("name", "last_name").distinct()


def submission_edges(processed: DataFrame, publications: DataFrame) -> DataFrame:
    """Submission edges of attachable records, whether or not the submitter is an existing person."""
    rows = processed.filter(F.col("submitter.name").isNotNull()).select(
        "seq", "doi", F.col("submitter.name").alias("name"), F.col("submitter.last_name").alias("last_name")
    )
    return _attached(rows, publications)


def link_submitters(processed: DataFrame, publications: DataFrame, persons: DataFrame) -> DataFrame:
    """Submission edges of attachable records whose submitter is an existing person."""
    return submission_edges(processed, publications).join(persons, ["name", "last_name"], "left_semi")


def load_graph(processed: DataFrame, categories: DataFrame) -> Graph:
    """The graph of ``processed`` records loaded into an empty store."""
    publications = upsert_publications(None, processed, categories)
    is_author = link_authors(processed, publications)
    persons = persons_of(is_author)
    return Graph(
        categories=categories.select("code", "name"),
        publications=publications,
        persons=persons,
        is_in=link_categories(processed, categories),
        is_author=is_author,
        submitted=link_submitters(processed, publications, persons),
    )


def upsert_category_table(old: DataFrame, new: DataFrame) -> DataFrame:
    """New names replace old ones by code; codes missing from ``new`` are kept."""
    return old.join(new.select("code"), "code", "left_anti").select("code", "name").unionByName(
        new.select("code", "name")
    )


def clear_graph(graph: Graph) -> Graph:
    """Every table emptied, schemas kept."""
    return Graph(**{name: df.limit(0) for name, df in graph.tables().items()})


# Up to this many codes, admission is tested against a literal array in each row.
LITERAL_CODE_LIMIT = 10_000


def code_literal(categories: DataFrame, limit: int = LITERAL_CODE_LIMIT):
    """The known codes as a literal array column, or None when there are more than ``limit``.

    The category table is collected only after its size is checked, just as a broadcast
    join would collect it.
    """
    codes = categories.select("code").filter(F.col("code").isNotNull()).distinct().limit(limit + 1).collect()
    if len(codes) > limit:
        return None
    return F.array(*[F.lit(r["code"]) for r in sorted(codes, key=lambda r: r["code"])]).cast("array<string>")


def admitted_flag(categories_col: str, codes) -> F.Column:
    """Whether a record's category tokens name one of ``codes`` (a literal array)."""
    return F.coalesce(F.arrays_overlap(F.col(categories_col), codes), F.lit(False))


def record_flags(processed: DataFrame, categories: DataFrame, *keep: str) -> DataFrame:
    """(seq, doi, *keep, admitted): whether each record names a known code.

    Null categories never do. With a bounded category table this is a projection;
    otherwise the known tokens are counted back per record through a join on ``seq``.
    """
    codes = code_literal(categories)
    if codes is not None:
        return processed.select("seq", "doi", *keep, admitted_flag("categories", codes).alias("admitted"))
    known = known_category_tokens(processed, categories).select("seq", F.lit(True).alias("admitted"))
    known = known.groupBy("seq").agg(F.max("admitted").alias("admitted"))
    return processed.select("seq", "doi", *keep).join(known, "seq", "left").select(
        "seq", "doi", *keep, F.coalesce("admitted", F.lit(False)).alias("admitted")
    )
