"""Stored graphs, JSON round trips and plan shapes."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pubgraph.operators.clean import clean_publications
from pubgraph.operators.graph import load_graph
from pubgraph.operators.loading import load_into_store, merge_batch, merge_into_store
from pubgraph.operators.store import GraphStore
from pubgraph.sources import records as record_io
from pubgraph.sources import taxonomy as tax
from tests.fixtures import pages, raw_records


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def same_graph(a, b):
    for name, df in a.tables().items():
        assert rows(df) == rows(getattr(b, name)), name


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="pubgraph-test-")


@pytest.fixture(scope="module")
def golden_inputs(spark):
    cats = tax.build_categories(pages(spark)).cache()
    processed = clean_publications(raw_records(spark)).cache()
    return processed, cats


def test_merge_in_order_equals_single_load(spark, scratch, golden_inputs):
    processed, cats = golden_inputs
    expected = load_graph(processed, cats)
    for cut in [1, 2, 4, 5, 8]:
        store = GraphStore(spark, f"{scratch}/g{cut}")
        load_into_store(store, processed.filter(F.col("seq") <= cut), cats, batch_id=0)
        merged = merge_into_store(store, processed.filter(F.col("seq") > cut), batch_id=1)
        same_graph(merged, expected)
        again = merge_into_store(store, processed.filter(F.col("seq") > cut), batch_id=1)
        same_graph(again, expected)
        replay = merge_into_store(store, processed.filter(F.col("seq") > cut))
        same_graph(replay, expected)


class BrokenStore(GraphStore):
    def commit(self, version, batch_id=None, **options):
        raise RuntimeError("made-up failure before commit")


def test_failed_merge_leaves_graph_unchanged(spark, scratch, golden_inputs):
    processed, cats = golden_inputs
    store = GraphStore(spark, scratch)
    before = load_into_store(store, processed.filter(F.col("seq") <= 2), cats)
    snapshot = {name: rows(df) for name, df in before.tables().items()}
    broken = BrokenStore(spark, scratch)
    with pytest.raises(RuntimeError):
        merge_into_store(broken, processed.filter(F.col("seq") > 2))
    after = GraphStore(spark, scratch).read()
    assert {name: rows(df) for name, df in after.tables().items()} == snapshot


def test_processed_json_round_trip(spark, scratch, golden_inputs):
    processed, _ = golden_inputs
    out = f"{scratch}/processed"
    record_io.write_processed(processed, out)
    assert rows(record_io.read_processed(spark, out)) == rows(processed)
    lines = [json.loads(line) for f in os.listdir(out) if f.endswith(".json") for line in open(f"{out}/{f}")]
    unmatched = [line for line in lines if line["submitter"]["name"] is None]
    assert unmatched and all(set(line["submitter"]) == {"name", "last_name"} for line in unmatched)
    assert all("report_number" not in line for line in lines if line["seq"] == 2)
    with pytest.raises(Exception):
        record_io.write_processed(processed.limit(2), out)
    assert record_io.read_processed(spark, out).count() == processed.count()


def test_taxonomy_json_round_trip(spark, scratch):
    rows_ = tax.extract_headings(pages(spark))
    tax.write_taxonomy(tax.newest_page_rows(rows_, pages(spark)), f"{scratch}/tax")
    back = tax.read_taxonomy(spark, f"{scratch}/tax").orderBy("position").collect()
    assert [(r.position, r.code, r.name) for r in back] == [
        (r.position, r.code, r.name) for r in rows_.orderBy("position").collect()
    ]


def test_taxonomy_files(spark):
    # Made-up stored files: a valid one, an escaped one, a truncated one, a non-array and an empty array.
    files = spark.createDataFrame(
        [
            (1, "2024-01-01 00:00:00", '[{"code": "a.B", "name": "One"}, {"code": "c.D"}, {"code": "a.B", "name": null, "x": 1}]'),
            (2, "2024-02-01 00:00:00", '[{"code": "c.D", "name": "\\u00c9t\\u00e9"}]'),
            (3, "2024-03-01 00:00:00", '[{"code": "a.B", "name": "Cut'),
            (4, "2024-04-01 00:00:00", '{"code": "a.B", "name": "Object"}'),
            (5, "2024-05-01 00:00:00", "[]"),
        ],
        "file_id long, saved_at string, body string",
    ).withColumn("saved_at", F.to_timestamp("saved_at"))
    got = [(r.file_id, r.position, r.code, r.name) for r in tax.read_taxonomy_files(files).orderBy("file_id", "position").collect()]
    assert got == [(1, 1, "a.B", "One"), (1, 2, "c.D", None), (1, 3, "a.B", None), (2, 1, "c.D", "Été")]
    assert sorted(r.file_id for r in tax.invalid_taxonomy_files(files).collect()) == [3, 4]
    assert dict(tax.categories_from_files(files).collect()) == {"a.B": None, "c.D": "Été"}


def test_chunks(spark, scratch):
    raw = raw_records(spark)
    sizes = lambda df: sorted(r[1] for r in df.groupBy("chunk_id").count().collect())
    assert sizes(record_io.chunk_records(raw, 2, 3)) == [3, 3]
    assert sizes(record_io.chunk_records(raw, 4, 3)) == [3, 3, 3]
    chunked = record_io.chunk_records(raw, 4, 4)
    assert sizes(chunked) == [1, 4, 4]
    assert [r.seq for r in chunked.filter("chunk_id = 2").collect()] == [9]
    record_io.write_chunks(chunked, f"{scratch}/chunks")
    folders = sorted(p for p in os.listdir(f"{scratch}/chunks") if p.startswith("chunk_id="))
    assert folders == ["chunk_id=0", "chunk_id=1", "chunk_id=2"]
    back = spark.read.schema(raw.schema).json(f"{scratch}/chunks/chunk_id=1")
    assert sorted(r.seq for r in back.collect()) == [5, 6, 7, 8]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_has_no_shuffle_or_python(spark, small_dir):
    plan = physical_plan(clean_publications(record_io.read_paper_records(spark, f"{small_dir}/paper_records.parquet")))
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(doi)]" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    raw = record_io.read_paper_records(spark, f"{small_dir}/paper_records.parquet")
    plan = physical_plan(clean_publications(raw).select("seq", "title"))
    assert "abstract" not in plan and "authors_parsed" not in plan


def test_graph_has_no_cartesian_product(spark, golden_inputs):
    processed, cats = golden_inputs
    for name, df in load_graph(processed, cats).tables().items():
        plan = physical_plan(df)
        assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_read_publications_accepts_hyphenated_fields(spark, scratch):
    # Made-up harvest lines, one of them not JSON at all.
    path = f"{scratch}/raw.json"
    with open(path, "w") as out:
        out.write('{"seq": 1, "doi": "10.1/a", "report-no": "R\\\\\'1", "journal-ref": "J"}\n')
        out.write('{"seq": 2, "doi": "10.1/b", "report_no": "R2"}\n')
        out.write("not json\n")
    raw = record_io.read_publications(spark, path)
    got = sorted((r.seq, r.report_no, r.journal_ref) for r in raw.filter("doi is not null").collect())
    assert got == [(1, "R\\'1", "J"), (2, "R2", None)]
    assert [r.report_number for r in clean_publications(raw).orderBy("seq").collect()] == ["R1", "R2"]


def test_merges_append_deltas_and_compact(spark, scratch, golden_inputs):
    processed, cats = golden_inputs
    expected = load_graph(processed, cats)
    store = GraphStore(spark, scratch)
    load_into_store(store, processed.filter(F.col("seq") <= 2), cats)
    for lo, hi in [(2, 4), (4, 6), (6, 9)]:
        merge_into_store(store, processed.filter((F.col("seq") > lo) & (F.col("seq") <= hi)))
    assert len(store.manifest()["is_author"]) == 4
    same_graph(store.read(), expected)
    store.compact()
    assert all(len(folders) == 1 for folders in store.manifest().values())
    same_graph(GraphStore(spark, scratch).read(), expected)


class WatchedStore(GraphStore):
    """Remembers which stored tables were read."""

    def stored_rows(self, table):
        self.tables_read.add(table)
        return super().stored_rows(table)

    def read_table(self, table, version=None):
        self.tables_read.add(table)
        return super().read_table(table, version)


def test_a_merge_reads_no_stored_edges_or_persons(spark, scratch, golden_inputs):
    processed, cats = golden_inputs
    store = WatchedStore(spark, scratch)
    store.tables_read = set()
    load_into_store(store, processed.filter(F.col("seq") <= 4), cats)
    for _ in range(2):
        merge_batch(store, processed.filter(F.col("seq") > 4))
    assert store.tables_read == {"categories", "publications"}
    same_graph(store.read(), load_graph(processed, cats))


def test_submitters_who_are_no_author_of_the_record_must_be_known(spark, scratch, golden_inputs):
    processed, cats = golden_inputs
    # Made-up submitters, whom no record lists: one is known from an earlier batch, one is not.
    known = processed.filter("size(authors) > 0").select(F.col("authors")[0].alias("person")).first()["person"]
    store = GraphStore(spark, scratch)
    load_into_store(store, processed, cats)
    code = cats.first()["code"]
    person = "struct<name: string, last_name: string>"
    for n, name in enumerate([known["name"], "Nobody"]):
        made_up = processed.limit(1).select(*[
            {"seq": F.lit(100 + n).cast("bigint"), "doi": F.lit(f"10.9/{n}"), "categories": F.array(F.lit(code)),
             "authors": F.array().cast(f"array<{person}>"), "submitter": F.struct(F.lit(name).alias("name"), F.lit(known["last_name"]).alias("last_name")).cast(person)}
            .get(c, F.col(c)).alias(c) for c in processed.columns
        ])
        merge_batch(store, made_up)
    assert [tuple(row) for row in store.read().submitted.filter("doi like '10.9/%'").collect()] == [(known["name"], known["last_name"], "10.9/0")]
