"""Raw and processed paper records: reading, writing and cutting into chunks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubgraph.schemas import PROCESSED_COLUMNS, PROCESSED_RECORD, RAW_RECORD
from pubgraph.session import cut_lineage


def read_paper_records(spark: SparkSession, path: str) -> DataFrame:
    """The raw record table stored as Parquet, read with the declared raw schema."""
    return spark.read.schema(RAW_RECORD).parquet(path)


# Harvest files may spell two fields with hyphens; both spellings are read.
HYPHENATED_FIELDS = {"report-no": "report_no", "journal-ref": "journal_ref"}


def read_publications(spark: SparkSession, path: str | list[str], after: int | Callable[[], int] = 0) -> DataFrame:
    """Raw JSON Lines files with the raw record columns.

    ``report-no`` and ``journal-ref`` are accepted for ``report_no`` and ``journal_ref``.
    Each field is read by itself: one that has another type than expected is null, and the
    others keep their values. A line that is not JSON gives no record. Lines that state no
    ``seq`` are numbered from ``after`` + 1 in load order: by file name, then by their place
    in the file. ``after`` may be a function, which is only called if there are such lines.
    """
    line = F.try_parse_json("value")
    block = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_block")
    df = spark.read.text(path).select(line.alias("_line"), block).filter(F.col("_line").isNotNull())
    spelled = {plain: hyphenated for hyphenated, plain in HYPHENATED_FIELDS.items()}

    def field(name: str, kind: str) -> Column:
        values = [F.try_variant_get("_line", f'$["{key}"]', kind) for key in (name, spelled.get(name)) if key]
        return F.coalesce(*values)

    types = {f.name: f.dataType.simpleString() for f in RAW_RECORD.fields}
    fields = {name: F.try_to_timestamp(field(name, "string")) if kind == "timestamp" else field(name, kind) for name, kind in types.items()}
    df = cut_lineage(df.select(*[value.alias(name) for name, value in fields.items()], "_block", F.monotonically_increasing_id().alias("_id")))
    if not df.filter(F.col("seq").isNull()).isEmpty():
        df = _numbered_by_block(df.drop("seq"), after() if callable(after) else after)
    return df.select(*types)


def _numbered_by_block(df: DataFrame, after: int) -> DataFrame:
    """Add ``seq``, counting from ``after`` + 1 by ``_block``, then ``_id``.

    A block of a file is read by one task, so the ids of its lines have no gaps. Its first
    number follows from the sizes of the blocks before it, and no record has to move.
    """
    blocks = df.groupBy("_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    # One row per block, so the window and the broadcast are bounded by the number of file blocks.
    starts = blocks.select("_block", (F.coalesce(before, F.lit(0)) - F.col("_first") + F.lit(after + 1)).alias("_start"))
    return df.join(F.broadcast(starts), "_block").withColumn("seq", F.col("_start") + F.col("_id"))


def write_processed(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write processed records as JSON Lines into the new folder ``path``.

    An existing folder is an error: earlier outputs are never deleted, so each run
    writes its own folder. Null scalar fields are left out of each line. The submitter is written as a map so
    that an unmatched submitter keeps both keys with null values. ``single_file`` gathers
    everything in one file in load order; leave it off for large outputs.
    """
    out = df.select(
        *[c for c in PROCESSED_COLUMNS if c != "submitter"],
        F.create_map(
            F.lit("name"), F.col("submitter.name"), F.lit("last_name"), F.col("submitter.last_name")
        ).alias("submitter"),
    )
    if single_file:
        out = out.repartition(1).sortWithinPartitions("seq")
    out.write.option("dateFormat", "yyyy-MM-dd").json(path)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Reload processed JSON Lines; a missing field reads as null."""
    return spark.read.schema(PROCESSED_RECORD).option("dateFormat", "yyyy-MM-dd").json(path)


def rank_by_key(df: DataFrame, key: str, rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... by a unique, orderable key without a single-task window.

    Rows are range-partitioned and sorted by the key; each row's index inside its
    partition comes from ``monotonically_increasing_id`` and each partition's offset from
    a cumulative sum over the per-partition counts, a table with one row per partition.
    The numbered table is checkpointed so both uses see the same partitioning.
    """
    spark = df.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    mid = F.monotonically_increasing_id()
    numbered = (
        df.repartitionByRange(n_parts, key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.shiftright(mid, 33))
        .withColumn("_local", mid.bitwiseAND(F.lit((1 << 33) - 1)))
    )
    numbered = cut_lineage(numbered)
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    # One row per partition, so the broadcast is bounded by the partition count.
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_local", "_offset")
    )


def chunk_records(raw: DataFrame, n_chunks: int | None = 3, n_records: int = 50_000) -> DataFrame:
    """Cut records in ``seq`` order into consecutive chunks of ``n_records``.

    Only the first ``n_chunks * n_records`` records are kept (all of them when
    ``n_chunks`` is None); the last chunk may be short and no chunk is empty.
    """
    ranked = rank_by_key(raw, "seq")
    if n_chunks is not None:
        ranked = ranked.filter(F.col("rank") <= F.lit(n_chunks * n_records))
    chunk = F.floor((F.col("rank") - 1) / F.lit(n_records)).cast("int")
    return ranked.withColumn("chunk_id", chunk).drop("rank")


def write_chunks(chunked: DataFrame, path: str) -> None:
    """Write each chunk as its own JSON Lines folder ``chunk_id=<n>`` under the new ``path``."""
    (
        chunked.repartitionByRange("chunk_id", "seq")
        .sortWithinPartitions("chunk_id", "seq")
        .write.partitionBy("chunk_id")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )
