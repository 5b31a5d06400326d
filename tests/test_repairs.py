"""Cases in which deliveries, plain files or taxonomy sources are not as tidy as usual."""

import json

from pyspark.sql import functions as F

from pubgraph.operators.clean import clean_publications
from pubgraph.operators.loading import load_into_store, merge_into_store
from pubgraph.operators.store import GraphStore
from pubgraph.session import work_dir
from pubgraph.sources import records
from pubgraph.sources.html_headings import page_headings
from pubgraph.sources.records import read_publications
from pubgraph.sources.taxonomy import extract_taxonomy, invalid_taxonomy_files, read_taxonomy_files


def _records(spark, tmp_path, name, lines):
    folder = tmp_path / name
    folder.mkdir()
    for i, text in enumerate(lines):
        (folder / f"part{i}.json").write_text(text)
    return read_publications(spark, str(folder))


def _line(doi, title, **more):
    return json.dumps({"id": title, "doi": doi, "title": title, "categories": "x.Y", "authors_parsed": [["Doe", "Jo", ""]], **more}) + "\n"


def test_files_without_a_load_order(spark, tmp_path):
    files = [
        _line("a", "first") + _line("a", "second", **{"report-no": "R1"}) + '{"doi": "b", "title": "half',
        _line("c", "other") + _line("a", "third", **{"report-no": "R2"}),
    ]
    rows = _records(spark, tmp_path, "plain", files).orderBy("seq").select("seq", "title", "report_no").collect()
    assert [tuple(row) for row in rows] == [(1, "first", None), (2, "second", "R1"), (3, "other", None), (4, "third", "R2")]


def test_an_odd_value_costs_one_field_only(spark, tmp_path):
    odd = [{"versions": [{"version": "v1"}]}, {"versions": "v1"}, {"versions": ["v1", "v2"]}, {"comments": {"a": 1}}, {"update_date": 2020}, {"authors_parsed": "Doe"}]
    rows = _records(spark, tmp_path, "odd", ["".join(_line(f"d{i}", f"t{i}", **more) for i, more in enumerate(odd)) + "not json\n"])
    found = {row["doi"]: row for row in rows.collect()}
    assert [found[f"d{i}"]["title"] for i in range(len(odd))] == [f"t{i}" for i in range(len(odd))] and len(found) == len(odd)
    assert found["d5"]["authors_parsed"] is None and found["d4"]["authors_parsed"] == [["Doe", "Jo", ""]]


def test_no_batch_of_another_source_is_lost(spark, tmp_path):
    categories = spark.createDataFrame([("x.Y", "Name")], "code string, name string")
    store = GraphStore(spark, work_dir(spark, "sources"))
    load_into_store(store, clean_publications(_records(spark, tmp_path, "a", [_line("a", "one")])), categories)
    later = clean_publications(_records(spark, tmp_path, "b", [_line("b", "two")]))
    merge_into_store(store, later, batch_id=42, source="files")
    other = clean_publications(_records(spark, tmp_path, "c", [_line("c", "three")]))
    for _ in range(2):  # the second is a replay
        merge_into_store(store, other, batch_id=0, source="stream")
    assert {row["doi"] for row in store.read().publications.collect()} == {"a", "b", "c"}
    assert store.current_version() == 3
    store.write(store.read())
    assert not GraphStore(spark, store.root).has_batch(42, "files")


def test_pages_without_headings_and_cut_inside_a_tag(spark):
    pages = spark.createDataFrame([(1, "<p>none</p>")], "page_id bigint, html string").withColumn("fetched_at", F.current_timestamp())
    assert extract_taxonomy(pages).collect() == []
    assert page_headings("<h4>c.D <span>(AB)</sp") == [("c.D", "AB")]


def test_only_one_array_of_objects_is_a_taxonomy_file(spark):
    bodies = ['\n\t[{"code": "a", "name": "A"}]', "[null]", '[{"code": "b"}] junk', "[] []", "[]", '{"code": "c"}', '[{"code"', "[1]"]
    files = spark.createDataFrame(list(enumerate(bodies)), "file_id bigint, body string").withColumn("saved_at", F.current_timestamp())
    assert [(row["file_id"], row["code"]) for row in read_taxonomy_files(files).collect()] == [(0, "a")]
    assert sorted(row["file_id"] for row in invalid_taxonomy_files(files).collect()) == [1, 2, 3, 5, 6, 7]


def test_lines_are_numbered_where_they_stand(spark, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(records, "cut_lineage", lambda df, cut=records.cut_lineage: stored.append(1) or cut(df))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # each file is read in several blocks
    files = ["".join(_line(f"{name}{i}", f"{name}{i}") + "not json\n" * (i % 3) for i in range(60)) for name in "ab"]
    rows = _records(spark, tmp_path, "long", files).orderBy("seq").select("seq", "title").collect()
    assert [tuple(row) for row in rows] == [(60 * n + i + 1, f"{name}{i}") for n, name in enumerate("ab") for i in range(60)]
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(stored) == 1  # records are parsed and stored once, not sorted and stored again
