"""Searches by spelling and by words, against comparing everything with everything."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from pubgraph.operators import suggestions
from pubgraph.operators.related import most_alike
from pubgraph.operators.suggestions import lookup_suggestions


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _spelled(text):
    return " ".join(text.lower().replace("\\", "").replace("'", "").split())


def test_suggestions_are_the_nearest_of_all_persons(spark):
    rng = random.Random(2)
    name = lambda: "".join(rng.choices("abeé", k=rng.randint(1, 9))).title()
    persons = list({(name(), name()) for _ in range(300)} | {("Jo", "O'Neil"), ("Jo", "ONeil"), ("", ""), ("A", "Long name of several words")})
    lookups = [(i, name(), name()) for i in range(40)] + [(50, None, "ONEIL"), (51, " jo ", "o'neil "), (52, "x" * 40, "y"), (53, "Jo", "O'Neil"), (54, None, "Zz"), (54, None, "Zz")]
    found = lookup_suggestions(
        spark.createDataFrame(persons, "name string, last_name string"), spark.createDataFrame(lookups, "lookup_id bigint, name string, last_name string")
    )
    expected = []
    for lookup_id, first, last in lookups:
        if (first, last) in persons:
            continue
        asked = _spelled(last) if first is None else _spelled(f"{first} {last}")
        near = sorted((_distance(asked, _spelled(p[1] if first is None else f"{p[0]} {p[1]}")), p[1], p[0]) for p in persons)[:3]
        expected += [(lookup_id, rank, first_name, last_name, d) for rank, (d, last_name, first_name) in enumerate(near, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_suggestions_with_fewer_persons_than_asked_for(spark):
    lookups = spark.createDataFrame([(1, "a", "b")], "lookup_id bigint, name string, last_name string")
    persons = spark.createDataFrame([("Ab", "B")], "name string, last_name string")
    assert [tuple(row) for row in lookup_suggestions(persons, lookups).collect()] == [(1, 1, "Ab", "B", 1)]
    assert lookup_suggestions(persons.limit(0), lookups).count() == 0


def test_related_texts_are_nearly_as_alike_as_the_best(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(600)]
    weights = [1 / (i + 1) for i in range(600)]
    texts = {i: " ".join(rng.choices(vocabulary, weights, k=40)) for i in range(500)} | {900: "", 901: "alone", 902: None}
    found = most_alike(spark.createDataFrame(list(texts.items()), "id bigint, text string")).collect()

    counts = {i: Counter((text or "").split()) for i, text in texts.items()}
    holding = Counter(word for c in counts.values() for word in c)
    vectors = {i: {w: n * math.log((len(texts) + 1) / (holding[w] + 1)) for w, n in c.items()} for i, c in counts.items()}
    length = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in vectors.items()}
    cosine = lambda a, b: sum(x * vectors[b].get(w, 0) for w, x in vectors[a].items()) / (length[a] * length[b] or 1)
    assert all(abs(row["similarity"] - cosine(row["id"], row["other"])) < 1e-9 for row in found)
    assert len({(row["id"], row["other"]) for row in found}) == len(found) and {row["id"] for row in found} == set(range(500))
    best = sum(sum(sorted((cosine(a, b) for b in texts if b != a), reverse=True)[:5]) for a in texts)
    assert sum(row["similarity"] for row in found) >= 0.95 * best


def test_spellings_are_compared_by_many_tasks(spark):
    asked = spark.createDataFrame([("full", f"jo do{n}") for n in range(20)], "kind string, asked string")
    known = spark.createDataFrame([("full", f"jo doe{n}") for n in range(200)], "kind string, known string")
    found = [suggestions._within(asked, known, 3), suggestions._with_everyone(asked, known)]
    tasks = [pairs.select("distance", F.spark_partition_id().alias("task")).agg(F.count_distinct("task")).first()[0] for pairs in found]
    assert min(tasks) > 1
    assert suggestions._with_everyone(asked, known).count() == 20 * 200
