"""Corpus jobs: each takes a session and a folder of Parquet tables and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubgraph.llm import bpe, languages, quality
from pubgraph.llm.exact_duplicates import exact_duplicates as find_exact_duplicates
from pubgraph.llm.lexical_search import build_index, search
from pubgraph.llm.licenses import scan_licenses
from pubgraph.llm.mixing import mix_sources
from pubgraph.llm.near_duplicates import near_duplicates as find_near_duplicates
from pubgraph.llm.neighbours import nearest_vectors as find_nearest_vectors
from pubgraph.llm.repeated_lines import drop_repeated_lines
from pubgraph.llm.resampling import resample
from pubgraph.llm.simhash import simhash_components


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_ids(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and digest both."""
    tokenizer = bpe.Tokenizer(spark, bpe.read_ranks(ranks_path or bpe.default_ranks_path()))
    encoded = _table(spark, data_dir, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the labels that they give it."""
    found = _table(spark, data_dir, "documents").select("doc_id", scan_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
    likeness = F.transform("matches", lambda match: 1 - match["errors"] / F.length(match["text"]))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_exact").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("exact_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("exact_labels", F.col("matches.label"))), ",").alias("labels"),
        F.when(F.col("n_exact") > 0, F.lit(1.0)).otherwise(F.greatest(F.coalesce(F.array_max(likeness), F.lit(0.0)), F.lit(0.0))).alias("score"),
        "matches",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, and the document of the group that stays."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that earlier documents hold."""
    return drop_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256")
    )


def _part(parts: int) -> Column:
    """A number below ``parts`` for each document, to hold some of them out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").filter(_part(5) != 0).select("doc_id", F.col("quality").alias("good"))
    model = quality.train(documents.join(labels, "doc_id"))
    scored = documents.select("doc_id", quality.statistics(F.col("text")).alias("values"))
    scored = scored.select("doc_id", (_part(5) == 0).alias("held_out"), model.score(F.col("values")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name one."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = languages.train(documents.filter(_part(4) != 2))
    found = documents.select("doc_id", (_part(4) == 2).alias("held_out"), languages.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return find_nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates; the document that names the class stays."""
    classes = find_near_duplicates(_table(spark, data_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents so that they are distributed like the benchmark texts."""
    drawn = resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and the smallest doc_id among its near duplicates."""
    return simhash_components(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share most with the words of each benchmark item."""
    return search(build_index(_table(spark, data_dir, "documents")), _table(spark, data_dir, "benchmark"))
