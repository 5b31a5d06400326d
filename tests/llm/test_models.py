import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pubgraph.llm import languages, quality
from pubgraph.llm.licenses import scan_licenses
from pubgraph.llm.mixing import mix_sources
from pubgraph.llm.neighbours import nearest_vectors


def test_licence_notices_with_typing_errors(spark):
    texts = ["x; All rights  reserved. CC-BY", "Released under the MTI Licence today", "all right reserved", "rights reserved all", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", scan_licenses(F.col("text")).alias("found"))
    found = {row["id"]: row["found"] for row in rows.collect()}
    assert (found[0]["n_exact"], found[0]["first_word"], found[0]["last_word"], found[0]["exact_labels"]) == (2, 1, 4, ["cc-by", "reserved"])
    assert [(match["label"], match["first_word"], match["errors"] > 0) for match in found[1]["matches"]] == [("mit", 0, True)]
    assert [match["label"] for match in found[2]["matches"]] == ["reserved"] and found[2]["n_exact"] == 0
    assert all(found[i]["n_exact"] == 0 and not found[i]["matches"] for i in (3, 4, 5))


def test_a_misspelled_notice_in_front_of_a_correct_one(spark):
    text = "all rights reservd by acme all rights reserved"  # made up for the test
    found = spark.createDataFrame([(text,)], "text string").select(scan_licenses(F.col("text")).alias("found")).first()["found"]
    assert [(match["first_word"], match["last_word"], match["errors"]) for match in found["matches"]] == [(0, 2, 1), (5, 7, 0)]


def test_words_of_a_notice_behind_characters_of_several_bytes(spark):
    texts = [f"{'é' * n} {'語 ' * 90}{'x' * (n % 3)}{'語' * n} all rights reservd" for n in range(1, 60)]  # made up for the test
    found = spark.createDataFrame([(text,) for text in texts], "text string").select("text", scan_licenses(F.col("text")).alias("found"))
    for text, row in found.collect():
        last = len(text.split()) - 1
        assert [(match["first_word"], match["last_word"], match["text"]) for match in row["matches"]] == [(last - 2, last, "all rights reservd")]


def test_mix_comes_near_its_targets(documents):
    rng = random.Random(1)
    docs = documents(*[(i, "w " * rng.randint(0, 40), "en", rng.choice("aaaaabc")) for i in range(600)], (600, None, "en", None), (601, "a b", None, None))
    taken, target, longest = defaultdict(int), {}, 40
    for row in mix_sources(docs).collect():
        taken[row["source"]] += row["size"] * row["copies"]
        target[row["source"]] = row["target"]
        assert 0 <= row["copies"] <= 2
    assert all(abs(taken[source] - target[source]) <= longest for source in target)
    assert mix_sources(docs.filter("false")).count() == 0


def test_languages_of_held_out_texts(documents):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["eau", "oi", "que"]}  # made-up languages

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20))

    model = languages.train(documents(*[(i, text(lang), lang) for i in range(20) for lang in sounds], (99, None, "aa"), (98, "x", None)))
    tests = documents(*enumerate([*map(text, sounds), None, "", "12 !?"]))
    found = {row["doc_id"]: row["found"]["lang"] for row in tests.select("doc_id", languages.identify(F.col("text"), model).alias("found")).collect()}
    assert [found[i] for i in range(6)] == [*sounds, "und", "und", "und"]


def test_a_rare_language_is_learned_beside_a_common_one(documents):
    common = [(i, f"sch ung er {i}", "bb") for i in range(400)]  # made-up languages
    model = languages.train(documents(*common, (400, "ka lo mi", "aa"), (401, "lo ka", "aa")), texts_per_language=2)
    assert "aa" in model.languages


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(200)]
    rows += [(200, rows[0][1]), (201, None), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for row in nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), vectors_per_block=64).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append(row["vec_id"])
    units = np.array([row[1] for row in rows[:201]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    right = sum(len(set(found[i]) & set(sorted((j for j in range(201) if j != i), key=lambda j: (-(units[i] @ units[j]), j))[:5])) for i in range(0, 201, 50))
    assert right >= 0.9 * 25 and found[0][0] == 200


def test_no_nearest_vector_is_missed(spark):
    units = np.random.default_rng(4).normal(size=(3_000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, unit.tolist()) for i, unit in enumerate(units)], "vec_id bigint, embedding array<double>")
    found = {(row["query_id"], row["rank"]): row["vec_id"] for row in nearest_vectors(vectors, vectors.filter("vec_id < 100")).collect()}
    cosines = units[:100] @ units.T
    np.fill_diagonal(cosines, -1)
    assert found == {(i, rank + 1): j for i, row in enumerate(cosines) for rank, j in enumerate(np.argsort(-row)[:5])}


@pytest.mark.parametrize("kinds", [(0, 1), (1,)])
def test_quality_rules_tell_junk_from_prose(documents, kinds):
    texts = {1: "Some calm words stand here, line by line.\nThey end well.", 0: "BUY### NOW$$$ | BUY### | "}
    docs = documents(*[(i, texts[kinds[i % len(kinds)]] * (1 + i % 5)) for i in range(60)], (99, None))
    model = quality.train(docs.withColumn("good", F.when(F.col("doc_id") < 60, F.col("text").startswith("Some").cast("int"))))
    scores = docs.select("doc_id", model.score(quality.statistics(F.col("text"))).alias("score")).collect()
    assert all(0 <= row["score"] <= 1 and (row["doc_id"] == 99 or (row["score"] > 0.5) == bool(kinds[row["doc_id"] % len(kinds)])) for row in scores)


def test_a_text_that_most_rows_repeat_is_sampled_like_others(documents):
    rows = [(i, "la la lu", "aa") for i in range(900)] + [(i, "zix zox", "bb") for i in range(900, 1_000)]
    model = languages.train(documents(*rows), texts_per_language=60)
    assert model.languages == ["aa", "bb"]
    good = documents(*rows).withColumn("good", (F.col("lang") == "bb").cast("int"))
    assert quality.train(good, most_texts=300).weights
