import random
import re
from itertools import combinations

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pubgraph.llm.simhash import RUNS_AT_ONCE, fingerprint, near_links, simhash_components
from pubgraph.operators.components import component_labels
from tests.llm.conftest import rows_by_id


def _fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints):
    """Smallest member of each component, comparing all pairs."""
    rep = {p: p for p in prints}
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 2 and rep[a] != rep[b]:
            low, high = sorted((rep[a], rep[b]))
            rep = {p: low if r == high else r for p, r in rep.items()}
    return rep


def test_fingerprints_by_their_definition():
    for text in [None, "", " \n", "a", "A b", "é É x", "one two three", "one TWO\x0bthree four", "x " * 40]:
        assert fingerprint(None if text is None else text.encode()) == _fingerprint(text)
    long_text = " ".join(str(i % 1_000) for i in range(RUNS_AT_ONCE + 900))
    assert fingerprint(long_text.encode()) == _fingerprint(long_text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(4)
    prints = {0, 2**64 - 1, 2**63}
    for _ in range(25):
        near = rng.getrandbits(64)
        for _ in range(12):  # a walk of steps of one to four bits
            prints.add(near)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                near ^= 1 << bit
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    links = near_links(spark.createDataFrame([(p,) for p in signed.values()], "print bigint"))
    found = {row["id"]: row["rep"] for row in component_labels(links).collect()}
    expected = _components(prints)
    together = {frozenset(p for p in prints if found.get(signed[p], signed[p]) == rep) for rep in {*found.values(), *signed.values()}} - {frozenset()}
    assert together == {frozenset(p for p in prints if expected[p] == rep) for rep in set(expected.values())}


def test_components_of_documents(documents):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    texts = {50: None, 40: "", 60: " ", 41: "one", 39: "ONE"}
    for at in range(100, 400, 10):
        text = rng.choices(words, k=300)
        for copy in range(4):
            texts[at + copy] = " ".join(text)
            text[rng.randrange(300)] = "changed"
    found = rows_by_id(simhash_components(documents(*texts.items()).withColumn("component_id", F.lit("clash"))))
    prints = {doc_id: _fingerprint(text) for doc_id, text in texts.items()}
    reps = _components(sorted(set(prints.values())))
    for doc_id, row in found.items():
        assert row["fingerprint"] == f"{prints[doc_id]:016x}"
        assert row["component_id"] == min(other for other in texts if reps[prints[other]] == reps[prints[doc_id]])
    assert len(found) == len(texts)


def test_empty_tables_repeated_rows_and_missing_ids(documents):
    assert simhash_components(documents((1, "a")).filter("false")).count() == 0
    rows = simhash_components(documents((7, "a b"), (7, "a b"), (None, "a b"), (None, "other"))).collect()
    assert sorted((row["doc_id"] or 0, row["component_id"] or 0) for row in rows) == [(0, 0), (0, 7), (7, 7), (7, 7)]
