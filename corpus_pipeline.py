"""Prepare documents for training: from raw texts to token ids.

``run(spark, data_dir)`` applies the stages in order. Each stage takes the documents that the
one before it kept, and its result is stored before the next one starts, so a lost executor
costs a part of one stage at most. Documents without a doc_id take part like all others, as
if they had the largest ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubgraph.llm import bpe, languages
from pubgraph.llm.mixing import mix_sources
from pubgraph.llm.near_duplicates import near_duplicates
from pubgraph.llm.repeated_lines import drop_repeated_lines
from pubgraph.session import cut_lineage


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
TEXTS_A_BATCH = 1_000


def with_every_doc_id(stage: Stage) -> Stage:
    """``stage`` with numbers above all others in place of missing doc_ids while it runs."""

    @wraps(stage)
    def numbered(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        ids = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0)).alias("last"), F.count_if(F.isnull("doc_id")).alias("missing")).first()
        if not ids["missing"]:
            return stage(spark, docs, data_dir)
        number = F.coalesce("doc_id", F.lit(ids["last"] + 1) + F.monotonically_increasing_id())
        kept = stage(spark, cut_lineage(docs.withColumns({"_no_id": F.isnull("doc_id"), "doc_id": number})), data_dir)
        return kept.withColumn("doc_id", F.when(~F.col("_no_id"), F.col("doc_id"))).drop("_no_id")

    return numbered


def with_small_batches(stage: Stage) -> Stage:
    """``stage``, exchanging few texts at a time with Python tasks.

    Batches are counted in rows, and the default of 10,000 whole texts takes much memory on
    both sides. The setting stays, because results are computed after the stage returns.
    """

    @wraps(stage)
    def small(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_A_BATCH)
        return stage(spark, docs, data_dir)

    return small


@with_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts in which one of the languages named in ``lang`` stands out.

    Texts that are null or without a letter go, and so do those between two languages.
    """
    found = languages.identify(F.col("text"), languages.train(docs))
    return docs.filter((found["lang"] != languages.UNDETERMINED) & (found["score"] > 0.5))


@with_small_batches
@with_every_doc_id
def drop_lines_of_others(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller doc_id holds; every document stays."""
    lines = drop_repeated_lines(docs, result="_kept")
    changed = {"text": F.col("_kept.text"), "n_chars": F.length("_kept.text").cast("bigint")}
    return lines.select(*[changed.get(name, F.col(f"`{name}`")).alias(name) for name in docs.columns])


@with_small_batches
@with_every_doc_id
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near duplicates.

    Of rows that repeat this doc_id, one stays.
    """
    chosen = cut_lineage(near_duplicates(docs).filter("doc_id = class_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")))
    repeated = docs.join(chosen.filter("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(chosen.filter("rows = 1"), "doc_id", "left_semi").unionByName(repeated)


@with_every_doc_id
def take_source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its share of the words."""
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("_doc_id")).agg(F.max("copies").alias("_copies")).filter("_copies > 0")
    repeated = docs.join(taken, docs["doc_id"] == taken["_doc_id"])
    one_each = F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")
    return repeated.select(*[docs[name] for name in docs.columns], one_each).drop("_copy")


@with_small_batches
def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, ids, restored): token ids, and whether they give the text back."""
    tokenizer = bpe.Tokenizer(spark, bpe.read_ranks(bpe.default_ranks_path()))
    encoded = docs.select("doc_id", "source", tokenizer.encode_and_restore(F.col("text")).alias("found"))
    return encoded.select("doc_id", "source", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids", "found.restored")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_lines_of_others),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", take_source_mix),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
