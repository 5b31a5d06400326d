"""The graph and the six analytical questions on a hand-made taxonomy and nine records."""

import pytest
from pyspark.sql import functions as F

from pubgraph.operators import analytics
from pubgraph.operators.clean import clean_publications
from pubgraph.operators.graph import load_graph
from pubgraph.sources.taxonomy import build_categories, extract_taxonomy
from tests.fixtures import pages, raw_records


@pytest.fixture(scope="module")
def golden(spark):
    cats = build_categories(pages(spark)).cache()
    return load_graph(clean_publications(raw_records(spark)), cats)


def lookups(spark):
    return spark.createDataFrame([(1, "P. C.", "Canfield"), (2, None, "Canfield")], "lookup_id long, name string, last_name string")


def test_taxonomy(spark):
    rows = extract_taxonomy(pages(spark)).orderBy("position").collect()
    assert [(r.position, r.code, r.name) for r in rows] == [
        (1, "cs.IT", "Information Theory"), (2, "math.IT", "Information Theory"), (3, "stat.CO", "Old name"),
        (4, "cs.LG", "Learning (ML) & AI"), (5, "stat.CO", "Computation"),
    ]
    cats = {r.code: r.name for r in build_categories(pages(spark)).collect()}
    assert cats == {"cs.IT": "Information Theory", "math.IT": "Information Theory",
                    "stat.CO": "Computation", "cs.LG": "Learning (ML) & AI"}


def test_table_sizes(golden):
    sizes = {name: df.count() for name, df in golden.tables().items()}
    assert sizes == {"categories": 4, "publications": 4, "persons": 5, "is_in": 7, "is_author": 8, "submitted": 3}


def test_publications(golden):
    rows = {r.doi: r for r in golden.publications.collect()}
    assert rows["10.1/a"].title == "Same" and str(rows["10.1/a"].update_date) == "2020-01-01"
    assert rows["10.1/a"].n_pages is None and rows["10.1/a"].report_number is None
    assert rows["10.1/b"].title == "Same" and rows["10.1/b"].n_figures == 2 and rows["10.1/b"].update_date is None
    assert rows["10.1/c"].title == "a  bs" and rows["10.1/c"].n_pages == 5
    assert rows["10.1/d"].report_number == "R9" and rows["10.1/d"].n_pages is None
    assert rows["10.1/b"].first_seq == 4 and rows["10.1/b"].seq == 4


def test_edges(golden):
    authors = {(r.doi, r.name, r.last_name) for r in golden.is_author.collect()}
    assert ("10.1/b", "W.", "van Dam") in authors and not any(a[2] == "Ghost" for a in authors)
    submitted = {(r.doi, r.name, r.last_name) for r in golden.submitted.collect()}
    assert submitted == {("10.1/a", "P. C.", "Canfield"), ("10.1/a", "B.", "Wang"), ("10.1/d", "A.", "Wang")}
    is_in = {(r.doi, r.code) for r in golden.is_in.collect()}
    assert {c for d, c in is_in if d == "10.1/a"} == {"cs.IT", "math.IT", "stat.CO"}


def test_top_authors(golden):
    got = [tuple(r) for r in analytics.top_authors(golden).collect()]
    assert got == [("P. C.", "Canfield", 2), ("A.", "Wang", 2), ("B.", "Wang", 2), ("T.", "ONeil", 1), ("W.", "van Dam", 1)]


def test_avg_authors(golden):
    got = analytics.avg_authors_in_category(golden, "stat.CO").collect()
    assert [(r.code, r.avg_authors) for r in got] == [("stat.CO", 3.0)]


def test_author_top_categories(spark, golden):
    got = analytics.author_top_categories(golden, lookups(spark)).orderBy("rank").collect()
    assert [(r.lookup_id, r.category_name, r.publications) for r in got] == [
        (1, "Computation", 2), (1, "Information Theory", 1), (1, "Information Theory", 1), (1, "Learning (ML) & AI", 1)]


def test_coauthors(spark, golden):
    got = analytics.coauthors(golden, lookups(spark)).orderBy(F.desc("NumberOfPublications"), "CoAuthor").collect()
    assert [(r.CoAuthor, r.NumberOfPublications) for r in got] == [("Wang", 2), ("ONeil", 1), ("van Dam", 1)]


def test_publication_category_counts(spark, golden):
    got = analytics.author_publication_category_counts(golden, lookups(spark)).collect()
    assert [(r.Publication, r.NumberOfCategories) for r in got] == [("Same", 5)]


def test_top_category_pairs(golden):
    got = [tuple(r) for r in analytics.top_category_pairs(golden).collect()]
    assert got == [
        ("Computation", "Information Theory", 1), ("Computation", "Information Theory", 1),
        ("Computation", "Learning (ML) & AI", 1), ("Information Theory", "Computation", 1),
        ("Information Theory", "Computation", 1),
    ]
