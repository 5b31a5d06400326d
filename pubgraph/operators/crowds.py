"""Co-authors on publications with very many authors, without listing every pair.

One DOI that is stamped on many records has thousands of authors, who are all co-authors of each
other. Their pairs grow with the square of the records. But persons who are on the same large
publications have the same co-authors there, so it is enough to look at each such *crowd* once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubgraph.operators.pairing import pairs_within
from pubgraph.session import cut_lineage

# Publications with more authors than this are large.
LARGE = 100


@dataclass(frozen=True)
class Coauthors:
    """All co-author pairs: those on other publications one by one, those on large ones by crowd."""

    pairs: DataFrame  # u, w (u < w), shared: publications that are not large
    members: DataFrame  # person, crowd: the sorted dois of the large publications that a person is on
    met: DataFrame  # crowd, other, common: crowds with large publications in common, themselves included

    def both_ways(self) -> DataFrame:
        """(person, co, shared, common): ``pairs`` from both sides, with the number of large publications in common."""
        pairs = self.pairs
        for end in ("u", "w"):
            pairs = pairs.join(self.members.select(F.col("person").alias(end), F.col("crowd").alias(f"{end}_crowd")), end, "left")
        common = F.coalesce(F.when(F.col("u_crowd").isNotNull() & F.col("w_crowd").isNotNull(), F.size(F.array_intersect("u_crowd", "w_crowd"))), F.lit(0))
        pairs = pairs.select("u", "w", "shared", common.alias("common"))
        sides = [F.struct(F.col(a).alias("person"), F.col(b).alias("co"), "shared", "common") for a, b in (("u", "w"), ("w", "u"))]
        return pairs.select(F.inline(F.array(*sides)))

    def counts(self) -> DataFrame:
        """(person, coauthors): distinct co-authors of every person who has any."""
        sizes = self.members.groupBy(F.col("crowd").alias("other")).agg(F.count(F.lit(1)).alias("n"))
        around = self.met.join(sizes, "other").groupBy("crowd").agg((F.sum("n") - 1).alias("n"))
        on_large = self.members.join(around, "crowd").select("person", "n")
        elsewhere = self.both_ways().filter("common = 0").groupBy("person").agg(F.count(F.lit(1)).alias("n"))
        return on_large.unionByName(elsewhere).groupBy("person").agg(F.sum("n").alias("coauthors"))

    def most_shared(self, k: int) -> DataFrame:
        """(person, co, shared): candidates that include the ``k`` co-authors with most shared publications, then by name."""
        def first(rows: DataFrame, group: str, *order) -> DataFrame:
            # One more than asked for, since a person may be among the first of their own crowd.
            place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
            return rows.withColumn("_place", place).filter(F.col("_place") <= k + 1).drop("_place")

        named = first(self.members.select(F.col("crowd").alias("other"), F.col("person").alias("co")), "other", "co")
        around = first(self.met.join(named, "other"), "crowd", F.desc("common"), "co")
        on_large = self.members.join(around, "crowd").filter("person <> co").select("person", "co", F.col("common").cast("long").alias("shared"))
        listed = self.both_ways().select("person", "co", (F.col("shared") + F.col("common")).alias("shared"))
        return listed.unionByName(on_large).groupBy("person", "co").agg(F.max("shared").alias("shared"))


def coauthors(authors: DataFrame, large: int = LARGE) -> Coauthors:
    """The co-authors among ``authors``, which has each (doi, person) once."""
    sizes = authors.groupBy("doi").agg((F.count(F.lit(1)) > large).alias("is_large"))
    authors = cut_lineage(authors.join(sizes, "doi"))
    pairs = pairs_within(authors.filter("not is_large").drop("is_large"), "doi", "person")
    pairs = pairs.groupBy("u", "w").agg(F.count(F.lit(1)).alias("shared"))
    members = cut_lineage(authors.filter("is_large").groupBy("person").agg(F.sort_array(F.collect_list("doi")).alias("crowd")))
    on = members.select("crowd").distinct().select("crowd", F.explode("crowd").alias("doi"))
    met = on.join(on.withColumnRenamed("crowd", "other"), "doi").groupBy("crowd", "other").agg(F.count(F.lit(1)).alias("common"))
    return Coauthors(pairs, members, cut_lineage(met))
