"""Repairs of records and graphs: missing DOIs, DOI spellings, and deliveries to take back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubgraph.functions.cleaning import ASCII_WHITESPACE_RUN, UNICODE_WHITESPACE_RUN
from pubgraph.operators.graph import Graph, load_graph, persons_of
from pubgraph.operators.store import GraphStore
from pubgraph.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_recovered_dois(raw: DataFrame) -> DataFrame:
    """Give records without a DOI the latest one that another record of the same ``id`` has.

    ``recovered`` tells which records took one. A DOI is missing if it is null or blank.
    """
    missing = F.coalesce(F.regexp_replace("doi", UNICODE_WHITESPACE_RUN, "") == "", F.lit(True))
    latest = raw.filter(~missing).groupBy("id").agg(F.max_by("doi", "seq").alias("_doi"))
    taken = raw.filter(missing).join(latest, "id", "left").withColumn("recovered", F.col("_doi").isNotNull())
    taken = taken.withColumn("doi", F.coalesce("_doi", "doi")).select(*raw.columns, "recovered")
    return raw.filter(~missing).withColumn("recovered", F.lit(False)).unionByName(taken)


def canonical_doi(doi: Column) -> Column:
    """The DOI without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.regexp_replace(doi, f"^{ASCII_WHITESPACE_RUN}|{ASCII_WHITESPACE_RUN}$", ""), UPPER, LOWER)


def unite_doi_spellings(graph: Graph) -> tuple[Graph, DataFrame]:
    """The graph with one publication for all spellings of a DOI, and (doi, spellings) of each.

    The properties are those of the spelling with the largest seq. Edges move to the united
    publication, and meet there if several spellings had them. Publications whose DOI is blank
    are left out with their edges.
    """
    def moved(table: DataFrame) -> DataFrame:
        return table.withColumn("doi", canonical_doi(F.col("doi"))).filter(F.length("doi") > 0)

    names = [name for name in graph.publications.columns if name not in ("doi", "first_seq", "seq")]
    spelled = moved(graph.publications.withColumn("_spelling", F.col("doi")))
    united = spelled.groupBy("doi").agg(
        F.max_by(F.struct(*names), "seq").alias("props"), F.min("first_seq").alias("first_seq"), F.max("seq").alias("seq"), F.array_sort(F.collect_set("_spelling")).alias("spellings")
    )
    united = cut_lineage(united.select("doi", "props.*", "first_seq", "seq", "spellings"))
    authors = moved(graph.is_author).distinct()
    edges = {"is_in": moved(graph.is_in).distinct(), "is_author": authors, "submitted": moved(graph.submitted).distinct()}
    return Graph(graph.categories, united.drop("spellings"), persons_of(authors), **edges), united.select("doi", "spellings")


def retract(store: GraphStore, retracted: DataFrame, remaining: DataFrame) -> Graph:
    """Take records back out of a stored graph, as if they had never been loaded.

    ``retracted`` and ``remaining`` are processed records. Only publications that the retracted
    ones name are built anew, from their remaining records; all others stay as they are. The
    six tables are committed together, so a failure leaves the stored graph unchanged, and
    retracting the same records again changes nothing.
    """
    old, version = store.read(), store.next_version()
    touched = cut_lineage(retracted.select("doi").distinct())
    anew = load_graph(cut_lineage(remaining.join(touched, "doi", "left_semi")), old.categories)
    tables = {"categories": store.keep_table(version, "categories")}
    for name in ("publications", "is_in", "is_author", "submitted"):
        kept = getattr(old, name).join(touched, "doi", "left_anti")
        tables[name] = store.write_table(version, name, kept.unionByName(getattr(anew, name)))
    tables["persons"] = store.write_table(version, "persons", persons_of(tables["is_author"]))
    store.commit(version)
    return Graph(**tables)
