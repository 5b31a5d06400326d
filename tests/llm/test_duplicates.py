import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from pubgraph.llm import near_duplicates as near
from pubgraph.llm.exact_duplicates import exact_duplicates
from pubgraph.llm.near_duplicates import _word_hashes, dart_signature, near_duplicates, word_cells
from tests.llm.conftest import rows_by_id

TEXTS = [None, "", " \n\t", "a b c d", "ab cd", "abc\x0bd", "abcdabcd", "abcd" * 50, "abcd" * 50 + "e", "1,2", "é è", "éè", "ab cd"]


def _expected(texts):
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\x0b\f\r"), []).append((-len(text or ""), doc_id))
    return {doc_id: (min(group)[1], len(group)) for group in groups.values() for _, doc_id in group}


def test_block_names_find_equal_texts(documents):
    docs = documents(*enumerate(TEXTS))
    # Three buckets for all names make many share one; blocks of four make many rounds.
    for options in ({}, {"block_chars": 4}, {"block_chars": 4, "bucket": lambda string: F.pmod(F.xxhash64(string), F.lit(3))}):
        found = rows_by_id(exact_duplicates(docs, **options))
        assert {doc_id: (row["keep_id"], row["group_size"]) for doc_id, row in found.items()} == _expected(TEXTS)
        assert all(row["kept"] == (row["keep_id"] == doc_id) for doc_id, row in found.items())


def test_exact_duplicates_of_nothing(documents, spark):
    assert exact_duplicates(documents((1, "a")).filter("false")).count() == 0


def test_signatures_agree_as_often_as_bags_are_alike():
    hashes = _word_hashes()
    words = [f"w{i}" for i in range(400)]
    changed = [*words[:360], *(f"v{i}" for i in range(40))]
    a, b = (word_cells(text, hashes, 5) for text in (words, changed))
    alike = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    agreeing = (dart_signature(a, 4096) == dart_signature(b, 4096)).mean()
    assert abs(alike - agreeing) < 0.03
    assert len(np.unique(word_cells(["x"] * 12, hashes, 5))) == 8  # each occurrence is a cell


def _classes(texts):
    """The smallest position in the class of each text, from comparing all pairs."""
    hashes = _word_hashes()
    cells = [set(word_cells((text or "").lower().split(), hashes, 5).tolist()) for text in texts]
    rep = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if cells[i] == cells[j] or len(cells[i] & cells[j]) >= 0.8 * len(cells[i] | cells[j]):
            rep = [min(rep[i], rep[j]) if x in (rep[i], rep[j]) else x for x in rep]
    return rep


def test_classes_are_those_of_all_pairs(documents):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(3_000)]
    texts = [None, "", "one two", "One  TWO", "one two three"]
    for _ in range(12):
        text = rng.choices(vocabulary, k=120)
        texts.append(" ".join(text))
        for changes in (0, 1, 2, 6):
            near = list(text)
            for at in rng.sample(range(120), changes):
                near[at] = rng.choice(vocabulary)
            texts.append(" ".join(near))
    texts += ["same line again and again " * n for n in (20, 21, 40)]
    found = rows_by_id(near_duplicates(documents(*enumerate(texts))))
    assert [found[i]["class_id"] for i in range(len(texts))] == _classes(texts)


def test_texts_just_too_different_are_compared_in_blocks(documents, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"word{i}" for i in range(3_000)]
    first = rng.choices(vocabulary, k=200)
    texts = []
    for _ in range(60):  # each is about 0.7 like the others, and a few have a closer relative
        text = list(rng.choice(texts).split() if len(texts) > 50 else first)
        for at in rng.sample(range(200), 3 if len(texts) > 50 else 4):
            text[at] = rng.choice(vocabulary)
        texts.append(" ".join(text))
    compared, links = [], near._links
    monkeypatch.setattr(near, "BLOCK", 7)
    monkeypatch.setattr(near, "_links", lambda pairs, *args: compared.append(pairs.count()) or links(pairs, *args))
    found = rows_by_id(near_duplicates(documents(*enumerate(texts))))
    expected = _classes(texts)
    assert [found[i]["class_id"] for i in range(len(texts))] == expected
    assert 1 < len(set(expected)) < 60 and sum(compared) < 600  # of 1,770 pairs


def test_near_duplicates_of_nothing_and_of_repeated_rows(documents):
    docs = documents((3, "a b c d e f"), (3, "a b c d e f"), (9, "a b c d e f")).withColumn("class_id", F.lit(1))
    assert {(row["doc_id"], row["class_id"]) for row in near_duplicates(docs).collect()} == {(3, 3), (9, 3)}
    assert near_duplicates(docs.filter("false")).count() == 0
