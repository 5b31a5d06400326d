"""Stored results are found by name in later sessions and replaced by later runs."""

from pubgraph.operators.store import GraphStore
from pubgraph.plans import jobs
from pubgraph.sources import outputs, records, taxonomy


def test_a_second_session_reads_the_graph_of_the_first(spark, small_dir, monkeypatch):
    expected = jobs.top_authors(spark, small_dir).collect()
    monkeypatch.setattr(jobs, "_STORED_GRAPHS", {})  # what only the first session knows
    monkeypatch.setattr(jobs, "build_graph", None)
    later = spark.newSession()
    assert jobs.top_authors(later, small_dir).collect() == expected


def test_a_rerun_replaces_what_readers_see_and_deletes_nothing(spark, small_dir):
    paths = []
    for _ in range(2):
        cleaned = jobs.clean_publications(spark, small_dir)
        paths.append(outputs.current(spark, f"processed records of {small_dir}")["path"])
    assert paths[0] != paths[1]
    assert all(records.read_processed(spark, path).count() == cleaned.count() for path in paths)
    subjects = jobs.extract_taxonomy(spark, small_dir).collect()
    stored = taxonomy.read_taxonomy(spark, outputs.current(spark, f"taxonomy of {small_dir}")["path"]).count()
    assert 0 < stored < len(subjects)


def test_jobs_load_a_cleared_graph_anew(spark, small_dir):
    before = jobs.graph_persons(spark, small_dir).count()
    assert {row["row_count"] for row in jobs.clear_graph(spark, small_dir).collect()} == {0}
    found = outputs.current(spark, jobs.graph_name(small_dir))
    assert GraphStore(spark, found["path"]).read().persons.count() == 0
    assert jobs.graph_persons(spark, small_dir).count() == before > 0
