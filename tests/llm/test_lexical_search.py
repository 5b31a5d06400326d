import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pubgraph.llm import lexical_search
from pubgraph.llm.lexical_search import build_index, search


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda letter: letter.group().lower(), term) for term in found]


def _expected(texts, items, k):
    """Score every document for every item."""
    counts = {doc_id: Counter(_terms(text)) for doc_id, text in texts.items()}
    N, L = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    for item_id, text in items:
        scores = []
        for doc_id, tf in counts.items():
            score = 0
            for term in set(_terms(text)) & set(tf):
                m = 100 - 50 + 50 * tf.total() * N // L
                score += math.floor(1000 * math.log((2 * N + 2) / (2 * df[term] + 1))) * (1_000_000_000 * tf[term] // (1000 * tf[term] + 20 * m))
            if score:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("docs_a_block, docs_a_shard", [(2_048, 32_768), (16, 100)])
def test_search_equals_scoring_all_documents(documents, spark, docs_a_block, docs_a_shard):
    rng = random.Random(6)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(3_000)] + ["É", "x_y", "Naïve"]
    texts = {i * 7 % 1_009: " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 5, 40, 200]))) for i in range(700)}
    texts |= {2_000: None, 2_001: "", 2_002: "?", 2_003: "w1 " * 9_000, 2_004: "W1", 2_005: "w1"}
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(20)] + [(30, None), (31, "absent"), (32, "w1 W1 w1"), (33, "")]
    index = build_index(documents(*texts.items()).repartition(3), docs_a_block, docs_a_shard)
    found = search(index, spark.createDataFrame(items, "item_id bigint, text string"), k=10)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(texts, items, 10))


def test_blocks_without_a_chance_stay_closed(monkeypatch):
    opened = []
    monkeypatch.setattr(lexical_search.zlib, "decompress", lambda packed, real=lexical_search.zlib.decompress: opened.append(1) or real(packed))
    shard = lexical_search._Shard(100, 10_000, 10)
    for doc_id in range(100):
        shard.add(doc_id, [b"common"] * 50 + [b"rare"] * (50 if doc_id in (3, 57) else 0) + [b"other"] * 50)
    rows = {row["term"]: row for batch in shard.rows(0) for row in batch.to_pylist()}
    lists = [(w, rows[t]["best"], {b["number"]: (b["best"], b["postings"]) for b in rows[t]["blocks"]}) for t, w in ((b"common", 3), (b"rare", 4_000))]
    ranking = lexical_search._Ranking(1, lists, 2, 10)
    for number in range(10):
        ranking.look_through(number, {})
    assert sorted(ranking.places.tolist()) == [3, 57]
    assert len(opened) < 12  # ten blocks hold the common word, two the rare one


def test_empty_tables_repeated_rows_and_missing_ids(documents, spark):
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b")], "item_id bigint, text string")
    none = documents((1, "a")).filter("false")
    assert search(build_index(none), items).count() == 0
    docs = documents((5, "a c"), (5, "a c"), (None, "a b"), (6, "b")).withColumn("rank", F.lit("clash"))
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in search(build_index(docs), items).collect()) == [(0, 1, 6), (1, 1, 6), (1, 2, 5), (1, 3, 5)]
    assert search(build_index(docs), items.filter("false")).count() == 0
