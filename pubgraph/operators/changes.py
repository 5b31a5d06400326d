"""What each delivery changed in the graph, without rebuilding the graph for every delivery.

Records are grouped by delivery first, so even a DOI that stands on a tenth of all records
costs one row a delivery. An edge is new in the delivery that holds the first record it
follows from; a publication's state after a delivery is that of its last admitted record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubgraph.operators.clean import clean_columns, filter_has_doi
from pubgraph.operators.graph import known_category_tokens
from pubgraph.operators.skew import join_unique_on_key
from pubgraph.operators.store import GraphStore
from pubgraph.schemas import PUBLICATION_PROPERTIES
from pubgraph.session import cut_lineage


def with_delivery(raw: DataFrame) -> DataFrame:
    """Add ``delivery``: the largest seq of the first delivery that ends at or after the record.

    That is the record's own delivery, unless files that arrived in the same moment mix
    their lines.
    """
    ends = raw.groupBy("staged_at", "staged_file").agg(F.max("seq").alias("end"))
    ends = ends.groupBy(F.col("staged_at").alias("_at")).agg(F.array_sort(F.collect_list("end")).alias("_ends"))
    joined = raw.join(ends, F.col("staged_at").eqNullSafe(F.col("_at")))
    return joined.withColumn("delivery", F.get(F.filter("_ends", lambda end: end >= F.col("seq")), F.lit(0))).drop("_at", "_ends")


def cleaned_with_delivery(raw: DataFrame) -> DataFrame:
    """Processed records with the ``delivery`` of each."""
    return clean_columns(filter_has_doi(with_delivery(raw)), "delivery")


def _properties() -> Column:
    return F.struct(*PUBLICATION_PROPERTIES).alias("props")


def delivered_publications(processed: DataFrame, categories: DataFrame) -> DataFrame:
    """(doi, delivery, props, first_seq): what each delivery leaves of each DOI it has admitted records for."""
    rows = known_category_tokens(processed.select("*", _properties()), categories, "delivery", "props")
    return rows.groupBy("doi", "delivery").agg(F.max_by("props", "seq").alias("props"), F.min("seq").alias("first_seq"))


def _new_people(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """(doi, delivery, n): edges to persons, counted in the delivery where each first follows."""
    attached = join_unique_on_key(rows, firsts, "doi").filter(F.col("seq") >= F.col("first_seq"))
    born = attached.groupBy("doi", "name", "last_name").agg(F.min("delivery").alias("delivery"))
    return born.groupBy("doi", "delivery").agg(F.count(F.lit(1)).alias("n"))


def graph_changes(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """One row for each delivery and DOI that the delivery changed in the graph.

    ``created`` tells whether the publication is new, ``changed_fields`` which properties of
    an older one have other values now; the counts are of its new edges. A value that changes
    and changes back within one delivery is no change.
    """
    processed = cut_lineage(cleaned_with_delivery(raw))
    states = cut_lineage(delivered_publications(processed, categories))
    by_delivery = Window.partitionBy("doi").orderBy("delivery")
    before = states.withColumn("before", F.lag("props").over(by_delivery))
    changed = [F.when(~F.col(f"props.{name}").eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in PUBLICATION_PROPERTIES]
    created = F.col("before").isNull()
    nodes = before.select("doi", "delivery", created.alias("created"), F.when(~created, F.array_compact(F.array(*changed))).alias("changed_fields"))

    firsts = cut_lineage(states.groupBy("doi").agg(F.min("first_seq").alias("first_seq")))
    submitter = processed.select("seq", "doi", "delivery", "submitter.*").filter(F.col("name").isNotNull())
    codes = known_category_tokens(processed, categories, "delivery").groupBy("doi", "code").agg(F.min("delivery").alias("delivery"))
    edges = {
        "new_categories": codes.groupBy("doi", "delivery").agg(F.count(F.lit(1)).alias("n")),
        "new_authors": _new_people(processed.select("seq", "doi", "delivery", F.inline("authors")), firsts),
        "new_submitters": _new_people(submitter, firsts),
    }
    rows = nodes
    for name, counts in edges.items():
        rows = rows.unionByName(counts.withColumnRenamed("n", name), allowMissingColumns=True)
    merged = rows.groupBy("doi", "delivery").agg(
        F.coalesce(F.max("created"), F.lit(False)).alias("created"),
        F.coalesce(F.max("changed_fields"), F.array().cast("array<string>")).alias("changed_fields"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in edges],
    )
    merged = merged.filter(F.col("created") | (F.size("changed_fields") > 0) | (F.col("new_categories") + F.col("new_authors") + F.col("new_submitters") > 0))
    ends = raw.groupBy("staged_file", "staged_at").agg(F.max("seq").alias("delivery"))
    return merged.join(ends, "delivery").select("staged_file", "staged_at", "doi", "created", "changed_fields", *edges)


class PublicationLog:
    """Publications as a stored log of changes; see ``history`` and ``as_of``.

    A delivery appends what it leaves of each DOI that it touched. No earlier row is read or
    rewritten for that; readers put the states together.
    """

    TABLE = "publication_log"

    def __init__(self, spark: SparkSession, root: str):
        self.store = GraphStore(spark, root)

    def append(self, processed: DataFrame, categories: DataFrame, batch_id: int) -> None:
        """Add the changes of later deliveries; ``processed`` has a ``delivery``. A batch is added once."""
        if self.store.has_batch(batch_id):
            return
        version = self.store.next_version()
        states = delivered_publications(processed, categories)
        self.store.append_table(version, self.TABLE, states.select("doi", "delivery", "props.*"))
        self.store.commit(version, batch_id)

    def history(self) -> DataFrame:
        """(doi, properties, valid_from, valid_to): unbroken runs of deliveries with the same properties."""
        by_delivery = Window.partitionBy("doi").orderBy("delivery")
        states = self.store.read_table(self.TABLE).withColumn("props", _properties())
        states = states.withColumn("before", F.lag("props").over(by_delivery))
        begun = states.filter(F.col("before").isNull() | ~F.col("props").eqNullSafe(F.col("before")))
        return begun.select("doi", *PUBLICATION_PROPERTIES, F.col("delivery").alias("valid_from"), F.lead("delivery").over(by_delivery).alias("valid_to"))

    def as_of(self, delivery: int) -> DataFrame:
        """(doi, properties): the publications as they stood after ``delivery``."""
        known = self.store.read_table(self.TABLE).filter(F.col("delivery") <= F.lit(delivery))
        return known.groupBy("doi").agg(F.max_by(_properties(), "delivery").alias("props")).select("doi", "props.*")

    def compact(self) -> None:
        """Store the log in one folder, without rows that repeat the state before."""
        version = self.store.next_version()
        rows = self.history().withColumnRenamed("valid_from", "delivery").drop("valid_to")
        self.store.write_table(version, self.TABLE, rows)
        self.store.commit(version)
