import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.conftest import DOCUMENTS

WORDS = {"en": ["the", "house", "river", "with", "they", "strong"], "xx": ["zuq", "oqa", "wyx", "qqu", "yza", "xow"]}


def _texts(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_language_stage_keeps_texts_in_one_known_language(documents, spark):
    rng = random.Random(1)
    rows = [(i, _texts(rng, lang, 30), lang) for i, lang in enumerate(["en", "xx"] * 40)]
    docs = documents(*rows, (100, None, "en"), (101, "123 ...", "xx"), (None, _texts(rng, "en", 30), None)).withColumn("found", F.lit("clash"))
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {*range(80), None}


def test_line_stage_leaves_a_repeated_line_in_the_first_document(documents, spark):
    docs = documents((2, "a repeated line\nown two"), (1, "own one\nA repeated line "), (3, None)).withColumn("lines", F.lit("mine"))
    found = {row["doc_id"]: row for row in pipeline.drop_lines_of_others(spark, docs, "").collect()}
    assert {doc_id: row["text"] for doc_id, row in found.items()} == {1: "own one\nA repeated line ", 2: "own two", 3: ""}
    assert {row["lines"] for row in found.values()} == {"mine"} and found[2]["n_chars"] == 7


def test_documents_without_an_id_stay(spark, documents):
    texts = ["the first river runs past the old mill and on to the sea", "a letter came late that winter with news from the north"]
    docs = documents((1, texts[0], "en", "a"), (None, texts[1], "en", "a"), (None, texts[0], "en", "a"))
    unique = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted((row["doc_id"] or 0, row["text"]) for row in unique.collect()) == [(0, texts[1]), (1, texts[0])]
    taken = pipeline.take_source_mix(spark, unique, "")
    assert {(row["doc_id"], row["text"]) for row in taken.collect()} == {(1, texts[0]), (None, texts[1])}


def test_near_duplicate_stage_keeps_one_of_each_class(documents, spark):
    rng = random.Random(2)
    text = [f"w{rng.randrange(999)}" for _ in range(80)]
    near = " ".join([*text[:-1], "other"])
    docs = documents((5, " ".join(text)), (3, near), (3, near), (4, "something else"), (None, near), (None, "no id"))
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row["doc_id"] or 0, row["text"]) for row in kept.collect()) == [(0, "no id"), (3, near), (4, "something else")]


def test_mixing_stage_repeats_and_leaves_out_whole_documents(documents, spark):
    docs = documents(*[(i, "two words", "en", "ab"[i % 2]) for i in range(200)], (None, "two words", "en", "a"))
    kept = pipeline.take_source_mix(spark, docs, "")
    assert kept.columns == docs.columns
    counts = {row["source"]: row["count"] for row in kept.groupBy("source").count().collect()}
    assert counts == {"a": pytest.approx(201, abs=2), "b": pytest.approx(75, abs=30)} or sum(counts.values()) == pytest.approx(301, abs=3)
    assert kept.select("text").distinct().collect() == [("two words",)]


def test_all_stages_turn_documents_into_restorable_ids(spark, small_dir, tmp_path):
    found = pipeline.run(spark, small_dir)
    assert found.columns == ["doc_id", "source", "n_tokens", "ids", "restored"]
    assert found.filter(~F.col("restored")).isEmpty() and found.count() > 50
    folder = str(tmp_path)
    spark.createDataFrame([], DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    assert pipeline.run(spark, folder).count() == 0
