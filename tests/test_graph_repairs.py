"""DOIs that are missing or spelled apart, deliveries to take back, and logs of changes."""

import pytest
from pyspark.sql import functions as F

from pubgraph.operators.changes import PublicationLog, cleaned_with_delivery
from pubgraph.operators.clean import clean_publications
from pubgraph.operators.graph import load_graph
from pubgraph.operators.loading import load_into_store
from pubgraph.operators.repairs import retract, with_recovered_dois
from pubgraph.operators.store import GraphStore
from pubgraph.plans import inputs
from pubgraph.schemas import PUBLICATION_PROPERTIES
from pubgraph.session import work_dir
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return inputs.paper_records(spark, odd_dir), inputs.categories(spark, odd_dir)


def _tables(graph):
    return {name: spark_rows(table) for name, table in graph.tables().items()}


def test_a_retracted_delivery_never_arrived(spark, records):
    raw, categories = records
    faulty = F.col("seq") % 3 == 0  # spread over many DOIs
    store = GraphStore(spark, work_dir(spark, "retract"))
    load_into_store(store, clean_publications(raw), categories)
    expected = _tables(load_graph(clean_publications(raw.filter(~faulty)), categories))
    for _ in range(2):  # the second time changes nothing
        assert _tables(retract(store, clean_publications(raw.filter(faulty)), clean_publications(raw.filter(~faulty)))) == expected
    assert _tables(GraphStore(spark, store.root).read()) == expected


def test_a_failed_retraction_changes_nothing(spark, records):
    raw, categories = records

    class Broken(GraphStore):
        def commit(self, *_, **__):
            raise RuntimeError("no space")

    root = work_dir(spark, "retract")
    some = clean_publications(raw.filter("seq % 20 = 0"))
    load_into_store(GraphStore(spark, root), some, categories)
    before = _tables(GraphStore(spark, root).read())
    with pytest.raises(RuntimeError, match="no space"):
        retract(Broken(spark, root), some.limit(5), some.limit(0))
    assert _tables(GraphStore(spark, root).read()) == before


def test_missing_dois_come_from_the_latest_record_of_the_paper(spark):
    rows = [(1, "p", None), (2, "p", "a"), (3, "p", "b"), (4, "p", "  "), (5, "q", ""), (6, None, None), (7, None, "c")]
    found = with_recovered_dois(spark.createDataFrame(rows, "seq bigint, id string, doi string")).orderBy("seq").collect()
    assert [(row["doi"], row["recovered"]) for row in found] == [
        ("b", True), ("a", False), ("b", False), ("b", True), ("", False), (None, False), ("c", False)
    ]


def test_the_log_tells_any_earlier_state(spark, records):
    raw, categories = records
    processed = cleaned_with_delivery(raw)
    ends = sorted(row[0] for row in processed.select("delivery").distinct().collect())
    early = F.col("delivery") <= ends[len(ends) // 2]
    log = PublicationLog(spark, work_dir(spark, "log"))
    for part in (early, early, ~early):  # the repeated batch is added once
        log.append(processed.filter(part), categories, batch_id=0 if part is early else 1)

    def states():
        return [spark_rows(log.as_of(end)) for end in (ends[0], ends[len(ends) // 3], ends[-1])], spark_rows(log.history())

    before = states()
    for end, found in zip((ends[0], ends[len(ends) // 3], ends[-1]), before[0]):
        graph = load_graph(clean_publications(raw.filter(F.col("seq") <= end)), categories)
        assert found == spark_rows(graph.publications.select("doi", *PUBLICATION_PROPERTIES))
    log.compact()
    assert states() == before
