"""Approximate and learned answers against exact brute-force values on small tables."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pubgraph.operators import analytics, similarity
from pubgraph.plans import inputs


@pytest.fixture(scope="module")
def small_graph(spark, small_dir):
    g = inputs.graph(spark, small_dir)
    return type(g)(**{k: v.cache() for k, v in g.tables().items()})


def test_distinct_authors_within_ten_percent(small_graph):
    exact = {r.code: r.authors for r in analytics.category_author_counts(small_graph).collect() if r.authors > 0}
    est = {r.code: r.authors_estimate for r in analytics.approx_distinct_authors_per_category(small_graph).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.1 * exact[c] for c in exact)


def test_quantiles_within_rank_tolerance(small_graph):
    values = sorted(r.n_authors for r in analytics.publication_author_counts(small_graph).collect())
    n = len(values)
    for r in analytics.approx_author_count_quantiles(small_graph).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.n_authors]
        assert any(abs(rank - r.p * n) <= 0.01 * n + 1 for rank in ranks)


def test_frequent_last_names(small_graph):
    edges = [r.last_name for r in small_graph.is_author.collect()]
    counts, total = Counter(edges), len(edges)
    got = {r.last_name: r.edges_estimate for r in analytics.frequent_last_names(small_graph).collect()}
    assert {n for n, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[n] >= 0.005 * total and abs(got[n] - counts[n]) <= 0.005 * total for n in got)


def test_near_duplicate_titles(spark, small_graph):
    # Two made-up near-copies of a real title are added so that high-similarity pairs exist.
    pubs = small_graph.publications.select("doi", "title")
    base = pubs.filter(F.size(F.split("title", " ")) >= 8).orderBy("doi").first()
    words = base.title.split(" ")
    extra = spark.createDataFrame(
        [("zz/copy1", " ".join(words)), ("zz/copy2", " ".join(words[:-1] + ["different"])), ("zz/short", "two words")],
        "doi string, title string",
    )
    allpubs = pubs.unionByName(extra)
    got = {(r.doi1, r.doi2): r.similarity for r in similarity.near_duplicate_titles(allpubs).collect()}
    def shingles(t):
        w = [x for x in t.lower().split() if x]
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    docs = [(r.doi, shingles(r.title)) for r in allpubs.collect() if r.title and len(r.title.lower().split()) >= 3]
    exact = {}
    for (d1, s1), (d2, s2) in combinations(sorted(docs), 2):
        exact[(d1, d2)] = len(s1 & s2) / len(s1 | s2)
    high = {k for k, v in exact.items() if v >= 0.8}
    assert high and len(high & set(got)) >= 0.9 * len(high)
    assert all(exact[k] >= 0.6 and abs(exact[k] - v) < 1e-12 for k, v in got.items())
