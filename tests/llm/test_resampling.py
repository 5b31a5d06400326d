import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from pubgraph.llm.resampling import kth_highest, resample
from tests.llm.conftest import rows_by_id


def _features(text):
    lowered = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(texts, target, percent):
    """All rows scored and sorted in one place."""
    source = Counter(b for text in texts.values() for b in _features(text)[1])
    wanted = Counter(b for text in target for b in _features(text)[1])
    S, T = sum(source.values()), sum(wanted.values())
    scores = {}
    for doc_id, text in texts.items():
        n_words, found = _features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (S + 10_000) / ((source[b] + 1) * (T + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        scores[doc_id] = n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((-row[3], doc_id) for doc_id, row in scores.items() if row[0] >= 20)
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(able[: len(able) * percent // 100], 1)}
    return {doc_id: (*row[1:], ranks.get(doc_id)) for doc_id, row in scores.items()}


def test_draw_equals_scoring_all_rows_in_one_place(documents, spark):
    rng = random.Random(3)
    vocabulary = ["a", "Straße", "É", "x1", "the", "of", "data", "naïve", "zz"]
    texts = {i: rng.choice(" .-\n").join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 19, 20, 60]))) for i in range(300)}
    texts |= {900: None, 901: "", 902: "!?", 903: "the data " * 40_000}
    target = spark.createDataFrame([("the data of naïve",), (None,), ("x1 x1 THE data",)], "text string")
    for percent in (5, 100):
        found = rows_by_id(resample(documents(*texts.items()).repartition(7), target, percent))
        rows = {doc_id: (row["n_features"], row["weight"], row["score"], row["rank"]) for doc_id, row in found.items()}
        assert rows == _expected(texts, ["the data of naïve", "x1 x1 THE data"], percent)


def test_selection_finds_every_rank_among_ties(spark):
    rng = random.Random(1)
    keys = [(rng.choice([-5, 0, 7, 2**40]), rng.randrange(9)) for _ in range(400)]
    table = spark.createDataFrame(keys, "high bigint, low bigint").repartition(5)
    for k in (1, 17, 200, 400):
        assert tuple(kth_highest(table, k)) == sorted(keys, reverse=True)[k - 1]


def test_empty_tables_repeated_rows_and_missing_ids(documents, spark):
    target = spark.createDataFrame([], "text string")
    assert resample(documents((1, "a")).filter("false"), target).count() == 0
    long_text = "word " * 30
    same = documents((1, long_text), (1, long_text), (None, long_text), (None, None)).withColumn("rank", F.lit("clash"))
    ranks = [row["rank"] for row in resample(same, target, percent=67).collect()]
    assert sorted(ranks, key=lambda rank: rank or 9) == [1, 2, None, None]
