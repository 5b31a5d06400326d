"""Connected components of any network, in rounds that follow the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubgraph.session import cut_lineage


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("rep"))
    larger = both.filter("dst > src").join(smallest, "src")
    return larger.select(F.col("dst").alias("src"), F.least("src", "rep").alias("dst")).distinct()


def _point_smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("rep"))
    near = edges.join(smallest, "src")
    moved = F.array(*[F.struct(F.col(node).alias("src"), F.col("rep").alias("dst")) for node in ("src", "dst")])
    return near.select(F.inline(moved)).filter("src <> dst").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, rep): the smallest member of the component of every node that has an edge.

    ``edges`` has src and dst, in either direction. Two star-making steps alternate until
    every node points to the smallest one; long paths shrink by a factor in each round.
    """
    stars = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).filter("src <> dst")
    stars, before = cut_lineage(stars.distinct()), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = cut_lineage(_point_smaller_to_smallest(_point_to_smallest(stars)))
    reps = stars.select(F.col("dst").alias("id")).distinct()
    return stars.select(F.col("src").alias("id"), F.col("dst").alias("rep")).unionByName(reps.withColumn("rep", F.col("id")))
