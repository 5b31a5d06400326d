"""Loading records into a stored graph, at once or batch by batch.

A first load writes every table whole, in dependency order, each computed from the
stored copy of the tables before it. A merge rewrites none and compares no edges: it
appends the publications, edges and persons of the batch, and the store's readers drop
repeats. So the work of a merge follows the batch, apart from one scan for the first
record of each DOI. Tables that do not depend on each other are written by concurrent
Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubgraph.operators.graph import (
    Graph,
    link_authors,
    link_categories,
    link_submitters,
    persons_of,
    submission_edges,
    upsert_category_table,
    upsert_publications,
)
from pubgraph.operators.store import GraphStore
from pubgraph.session import cut_lineage


def load_into_store(
    store: GraphStore, processed: DataFrame, categories: DataFrame, batch_id: int | None = None, summaries=None
) -> Graph:
    """Replace the stored graph by the graph of ``processed`` (as if loaded into an empty store)."""
    version = store.next_version()
    cats = store.write_table(version, "categories", categories.select("code", "name"))
    with ThreadPoolExecutor(max_workers=2) as pool:
        is_in_job = pool.submit(store.write_table, version, "is_in", link_categories(processed, cats))
        pubs = store.write_table(version, "publications", upsert_publications(None, processed, cats))
        is_author = store.write_table(version, "is_author", link_authors(processed, pubs))
        persons_job = pool.submit(store.write_table, version, "persons", persons_of(is_author))
        submitted = store.write_table(
            version, "submitted", link_submitters(processed, pubs, is_author.select("name", "last_name"))
        )
        is_in, persons = is_in_job.result(), persons_job.result()
    new = Graph(cats, pubs, persons, is_in, is_author, submitted)
    for name, summary in (summaries or {}).items():
        store.write_table(version, name, summary(is_author))
    store.commit(version, batch_id, replaces=True)
    return new


def new_rows(candidates: DataFrame, old: DataFrame, keys: list[str], scope: list[str]) -> DataFrame:
    """Distinct ``candidates`` rows whose ``keys`` are not in ``old``.

    Only old rows sharing a ``scope`` value with some candidate are compared, through a
    semi join on the candidates' scope values. That side comes from one batch; adaptive
    execution measures it at run time and broadcasts it when it is small, and otherwise
    the semi join shuffles.
    """
    in_scope = candidates.select(*scope).distinct()
    return candidates.join(old.join(in_scope, scope, "left_semi"), keys, "left_anti").distinct()


def _batch_submitters(store: GraphStore, processed: DataFrame, pubs: DataFrame, is_author: DataFrame) -> DataFrame:
    """Submission edges of a batch whose authorship edges are ``is_author``.

    A submitter whom the record lists as an author is a person by that. Only others, which
    cleaned records don't have, are looked up among the stored persons.
    """
    submitter = F.col("submitter")
    same = lambda author: (author["name"] == submitter["name"]) & (author["last_name"] == submitter["last_name"])
    listed = F.coalesce(F.exists("authors", same), F.lit(False))
    edges = submission_edges(processed.filter(listed), pubs)
    others = processed.filter(~listed & submitter["name"].isNotNull())
    if others.isEmpty():
        return edges
    person = ["name", "last_name"]
    asked = others.select("submitter.*").distinct()
    persons = store.stored_rows("persons").select(*person).unionByName(is_author.select(*person)).join(asked, person, "left_semi")
    return edges.unionByName(link_submitters(others, pubs, persons)).distinct()


def merge_batch(
    store: GraphStore,
    processed: DataFrame,
    categories: DataFrame | None = None,
    batch_id: int | None = None,
    summaries=None,
    source: str = "",
) -> None:
    """Merge a batch that follows the stored records in load order; commit it atomically.

    With a ``batch_id`` of ``source`` already committed, nothing is written: a replayed batch changes
    nothing, and merging the same records again changes no table that readers see. A failure before the
    commit leaves the previous version in place. ``summaries`` maps a table name to a
    function of new authorship edges; its rows are appended to that table in the same
    version, so they commit together with the graph.
    """
    if batch_id is not None and store.has_batch(batch_id, source):
        return
    processed = cut_lineage(processed)  # cleaned once for all tables
    version = store.next_version()
    if categories is None:
        cats = store.keep_table(version, "categories")
    else:
        cats = store.write_table(version, "categories", upsert_category_table(store.read_table("categories"), categories))
    with ThreadPoolExecutor(max_workers=2) as pool:
        is_in = pool.submit(store.append_table, version, "is_in", link_categories(processed, cats))
        earlier = store.publication_changes().select("doi", "first_seq").join(processed.select("doi"), "doi", "left_semi")
        changed = store.append_table(version, "publications", upsert_publications(None, processed, cats))
        first = earlier.unionByName(changed.select("doi", "first_seq")).groupBy("doi").agg(F.min("first_seq").alias("first_seq"))
        pubs = cut_lineage(first)
        is_author = store.append_table(version, "is_author", link_authors(processed, pubs))
        persons = pool.submit(store.append_table, version, "persons", persons_of(is_author))
        store.append_table(version, "submitted", _batch_submitters(store, processed, pubs, is_author))
        is_in.result(), persons.result()
    if summaries:
        new_edges = new_rows(is_author, store.stored_rows("is_author"), ["name", "last_name", "doi"], ["doi"])
        for name, summary in summaries.items():
            store.append_table(version, name, summary(new_edges))
    store.commit(version, batch_id, source=source)


def merge_into_store(store: GraphStore, processed: DataFrame, *args, **options) -> Graph:
    """``merge_batch``, then the whole graph."""
    merge_batch(store, processed, *args, **options)
    return store.read()
