"""Individuals from authorship edges, against a union-find over the same evidence."""

import re
from collections import defaultdict
from dataclasses import replace

from pubgraph.operators.disambiguation import individuals
from pubgraph.operators.graph import empty_graph
from pubgraph.plans import inputs


def block(name, last_name):
    parts = [p for p in re.split(r"[\s.\-]+", name) if p]
    return last_name + "|" + "".join(p[0].upper() for p in parts)


def test_individuals_match_union_find(spark, small_dir):
    g = inputs.graph(spark, small_dir)
    edges = [(r.name, r.last_name, r.doi) for r in g.is_author.collect()]
    codes = defaultdict(set)
    for r in g.is_in.collect():
        codes[r.doi].add(r.code)
    by_doi = defaultdict(list)
    for e in edges:
        by_doi[e[2]].append(e)
    parent = {e: e for e in edges}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    first_seen = {}
    for e in edges:
        name, last, doi = e
        keys = [("co", block(name, last), q[1], q[0]) for q in by_doi[doi] if (q[0], q[1]) != (name, last)]
        keys += [("cat", last, name, c) for c in codes[doi]]
        for k in keys:
            if k in first_seen:
                union(e, first_seen[k])
            else:
                first_seen[k] = e
    expected = defaultdict(set)
    for e in edges:
        expected[find(e)].add(e)
    got = defaultdict(set)
    rows = individuals(g).collect()
    assert len(rows) == len(edges)
    for r in rows:
        got[r.individual].add((r.name, r.last_name, r.doi))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))
    assert all(len({block(n, ln) for n, ln, _ in members}) == 1 for members in got.values())


def test_large_publications_link_without_pairs(spark, small_dir):
    g = inputs.graph(spark, small_dir)
    expected = sorted(map(tuple, individuals(g).collect()))
    for large in (2, 4):
        assert sorted(map(tuple, individuals(g, large=large).collect())) == expected


def test_publication_with_very_many_authors(spark):
    """30,000 authors have 900 million pairs. All names are made up for the test."""
    n = 30_000
    crowd = spark.range(n).selectExpr("concat('A', id) name", "concat('L', id) last_name", "'10.1/crowd' doi")
    more = [("A1", "L1", "10.1/x"), ("A2", "L2", "10.1/x"), ("A3", "L3", "10.1/alone"), ("Anna", "L1", "10.1/y"), ("A2", "L2", "10.1/y")]
    is_author = crowd.unionByName(spark.createDataFrame(more, crowd.schema))
    found = individuals(replace(empty_graph(spark), is_author=is_author)).filter("last_name in ('L1', 'L2', 'L3')").collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.individual].add((r.name, r.doi))
    assert sorted(map(sorted, groups.values())) == [
        [("A1", "10.1/crowd"), ("A1", "10.1/x"), ("Anna", "10.1/y")],
        [("A2", "10.1/crowd"), ("A2", "10.1/x")],
        [("A2", "10.1/y")],
        [("A3", "10.1/alone")],
        [("A3", "10.1/crowd")],
    ]
