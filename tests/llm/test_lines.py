import numpy as np
from pyspark.sql import functions as F

from pubgraph.llm.repeated_lines import PerfectHash, drop_repeated_lines
from tests.llm.conftest import rows_by_id


def test_perfect_hash_numbers_keys_without_gaps():
    rng = np.random.default_rng(2)
    high, low = rng.integers(-(2**63), 2**63 - 1, (2, 5_000))
    low[:10] = 7  # keys may share one half
    hashing = PerfectHash.build(high, low)
    assert sorted(hashing.number(high, low)) == list(range(5_000))


def _expected(texts, least=10):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))

    first = {}
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    return ["\n".join(line for line in (text or "").split("\n") if len(key(line)) < least or first[key(line)] == i) for i, text in enumerate(texts)]


def test_lines_stay_with_the_first_document(documents):
    common = "A line that all share"
    texts = [f"{common}\nonly here {i}\n  {common.upper()}\t\nshort\r\nÉtéÉtéÉté{i % 3}\n" for i in range(40)]
    texts += [None, "", "\n\n", common, "ééééééééé\nééééééééé", "ééééééééé", "éééééééééé", "éééééééééé"]
    docs = documents(*enumerate(texts)).withColumn("lines", F.lit("clash"))
    for per_shard in (7, 250_000):  # many shards with copies, and one shard
        found = rows_by_id(drop_repeated_lines(docs, lines_per_shard=per_shard))
        assert [found[i]["lines"]["text"] for i in range(len(texts))] == _expected(texts)
    assert found[40]["lines"]["n_lines"] == 1 and found[43]["lines"]["n_dropped"] == 1


def test_repeated_rows_are_one_document(documents):
    docs = documents((1, "a line of some length"), (1, "a line of some length"))
    assert [row["lines"]["n_dropped"] for row in drop_repeated_lines(docs).collect()] == [0, 0]
    assert drop_repeated_lines(docs.filter("false")).count() == 0
