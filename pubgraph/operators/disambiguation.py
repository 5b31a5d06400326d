"""Splitting and merging name-keyed persons into individuals.

Persons are keyed by the exact (name, last_name) pair, so one pair may stand for several
people and one person may appear under several spellings ("P. C." and "Paul C."). Here
every authorship edge (person, doi) is a node, linked to evidence nodes:

- one per co-author, keyed by the person's name block (last name and the initials of
  the given names) and the co-author: edges in one block that share a co-author join,
  which merges spellings of one name and keeps a person's papers with common
  collaborators together;
- one per category of the publication, keyed by the exact person and the code: a
  person's papers in a common category join even without common co-authors.

Individuals are the connected components of this bipartite network. A name pair whose
papers share neither co-authors nor categories splits into several individuals. Evidence
nodes are not stored: each of their edges is linked to the first one instead.

The co-authors of a publication with very many authors are never paired. What they would
link follows from who is on it and which blocks these persons belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubgraph.operators.graph import Graph
from pubgraph.operators.network import Network, connected_components
from pubgraph.session import cut_lineage
from pubgraph.sources.records import rank_by_key


def initials(name: F.Column) -> F.Column:
    """Upper-cased first letters of the given-name parts: "Paul C." and "P.C." give "PC"."""
    parts = F.filter(F.split(name, r"[\s.\-]+"), lambda p: p != "")
    return F.array_join(F.transform(parts, lambda p: F.upper(F.substring(p, 1, 1))), "")


def _to_first(edges: DataFrame, *evidence: str) -> DataFrame:
    """(src, dst): every edge ``id`` linked to the smallest one with the same evidence."""
    first = F.min("id").over(Window.partitionBy(*evidence))
    return edges.select(F.col("id").alias("src"), first.alias("dst")).filter("src <> dst").distinct()


def _coauthor_links(authors: DataFrame, large: int) -> DataFrame:
    """(src, dst) between edges of one block that share a co-author.

    ``authors`` has id, person, block and doi. On publications with up to ``large`` (at least 2)
    authors, these are paired. On a larger one all edges of a block have a common co-author, so
    the first of them stands for the block there.
    """
    sizes = authors.groupBy("doi").agg((F.count(F.lit(1)) > large).alias("is_large"))
    authors = cut_lineage(authors.join(sizes, "doi"))
    few, many = authors.filter("not is_large"), authors.filter("is_large")
    others = few.select("doi", F.col("person").alias("other"))
    shared = cut_lineage(few.join(others, "doi").filter("person <> other").select("block", "other", "id"))

    blocks = many.groupBy("doi", "block").agg(F.min("id").alias("id"), F.min("person").alias("low"), F.max("person").alias("high"))
    blocks = cut_lineage(blocks)

    def besides(person: str, side: str = "") -> F.Column:
        """Whether the block has another member on the publication than ``person``."""
        return (F.col(f"low{side}") != F.col(person)) | (F.col(f"high{side}") != F.col(person))

    on_large = many.select("doi", F.col("person").alias("other"))
    met = shared.select("block", "other").distinct().join(on_large, "other").join(blocks, ["doi", "block"]).filter(besides("other"))

    # Two large publications link a block that is on both, if one of their common authors is a co-author on both.
    pairs = on_large.join(on_large.withColumnRenamed("doi", "doi2"), "other").filter("doi < doi2").groupBy("doi", "doi2")
    pairs = pairs.agg(F.count(F.lit(1)).alias("common"), F.min("other").alias("one"), F.max("other").alias("two"))
    second = blocks.select("block", *[F.col(c).alias(f"{c}2") for c in ("doi", "id", "low", "high")])
    both = pairs.join(blocks, "doi").join(second, ["doi2", "block"])
    both = both.filter((F.col("common") > 2) | (besides("one") & besides("one", "2")) | (besides("two") & besides("two", "2")))
    return (
        _to_first(shared.unionByName(met.select("block", "other", "id")), "block", "other")
        .unionByName(_to_first(many, "doi", "block"))
        .unionByName(both.select(F.col("id2").alias("src"), F.col("id").alias("dst")))
    )


def individuals(g: Graph, large: int = 100) -> DataFrame:
    """(name, last_name, doi, individual, individual_size, persons_merged).

    ``individual`` numbers the components; ``individual_size`` counts its authorship
    edges and ``persons_merged`` the distinct name pairs in it. The authors of a publication
    with more than ``large`` of them are not paired; the result is the same.
    """
    edges = g.is_author.select("name", "last_name", "doi", F.struct("last_name", "name", "doi").alias("_k"))
    edges = cut_lineage(rank_by_key(edges, "_k", "id").drop("_k"))
    block = F.concat_ws("|", "last_name", initials(F.col("name")))
    authors = edges.withColumn("person", F.min("id").over(Window.partitionBy("last_name", "name")))
    authors = cut_lineage(authors.select("id", "person", "doi", F.min("id").over(Window.partitionBy(block)).alias("block")))
    topical = _to_first(authors.join(g.is_in, "doi"), "person", "code")
    links = cut_lineage(_coauthor_links(authors, large).unionByName(topical))
    comp = connected_components(Network(edges.select("id"), links))
    labelled = cut_lineage(edges.join(comp, "id").select("name", "last_name", "doi", F.col("rep").alias("individual")))
    sizes = labelled.groupBy("individual").agg(
        F.count(F.lit(1)).alias("individual_size"),
        F.count_distinct("name", "last_name").alias("persons_merged"),
    )
    return labelled.join(sizes, "individual")
