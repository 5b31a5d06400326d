"""Known persons whose names are spelled most like those that analysts looked up in vain.

The distance of two spellings is the fewest characters to insert, delete or replace. If it is
at most d, and one spelling is cut in d + 1 segments, then at least one segment stands
unchanged in the other spelling, moved by d places at most. So spellings meet in an equi-join
on segments, and only those that share one are compared. Most lookups find enough persons
within a few changes; the others are searched again with a larger distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubgraph.functions.cleaning import UNICODE_WHITESPACE_RUN, strip_quotes
from pubgraph.session import cut_lineage

DISTANCES = (1, 3, 6)
PERSON_KEY = ["name", "last_name"]


def spelling(*names: str) -> Column:
    """Lower case, without backslashes and apostrophes, white space made single spaces."""
    joined = strip_quotes(F.lower(F.concat_ws(" ", *names)))
    return F.trim(F.regexp_replace(joined, UNICODE_WHITESPACE_RUN, " "))


def _cut(length: Column, part: Column, parts: int) -> Column:
    return F.floor(part * length / F.lit(parts)).cast("int")


def _tasks(df: DataFrame) -> int:
    """How many tasks compare spellings: short rows, but much work for each, so they are not sized by bytes."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _within(asked: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """(kind, asked, known, distance): the pairs of spellings at most ``most`` changes apart."""
    parts = most + 1
    numbers = F.explode(F.sequence(F.lit(0), F.lit(most)))
    length = F.length("known")
    segments = known.select("kind", "known", length.alias("length"), numbers.alias("part"))
    start, end = _cut(F.col("length"), F.col("part"), parts), _cut(F.col("length"), F.col("part") + 1, parts)
    segments = segments.select("kind", "known", "length", "part", F.substring("known", start + 1, end - start).alias("segment"))

    lengths = F.sequence(F.greatest(F.length("asked") - most, F.lit(0)), F.length("asked") + most)
    probes = asked.select("kind", "asked", F.explode(lengths).alias("length")).select("*", numbers.alias("part"))
    places = F.sequence(F.greatest(start - most, F.lit(0)), F.greatest(F.least(start + most, F.length("asked") - (end - start)), F.lit(0)))
    probes = probes.filter(F.greatest(start - most, F.lit(0)) <= F.greatest(F.length("asked") - (end - start), F.lit(0)))
    probes = probes.select("*", F.explode(places).alias("place"), (end - start).alias("size"))
    probes = probes.select("kind", "asked", "length", "part", F.substring("asked", F.col("place") + 1, F.col("size")).alias("segment")).distinct()

    tasks, place = _tasks(known), ["kind", "length", "part", "segment"]
    pairs = probes.repartition(tasks, *place).join(segments.repartition(tasks, *place).hint("shuffle_hash"), place)
    pairs = pairs.select("kind", "asked", "known").repartition(tasks, "asked", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("asked", "known", most)).filter("distance >= 0")


def _with_everyone(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(kind, asked, known, distance) of all pairs of spellings; each task has a share of the known ones."""
    tasks = _tasks(known)
    shares = known.withColumn("share", F.pmod(F.xxhash64("known"), F.lit(tasks))).repartition(tasks, "kind", "share")
    met = asked.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))))
    pairs = shares.join(met.repartition(tasks, "kind", "share"), ["kind", "share"])
    return pairs.select("kind", "asked", "known", F.levenshtein("asked", "known").alias("distance"))


def lookup_suggestions(persons: DataFrame, lookups: DataFrame, k: int = 3) -> DataFrame:
    """(lookup_id, rank, name, last_name, distance): the ``k`` persons nearest to each unmatched lookup.

    Lookups without a given name are compared by last name alone. Equal distances are ranked
    by last name, then name.
    """
    unmatched = lookups.join(persons, PERSON_KEY, "left_anti")
    only_last = F.col("name").isNull()
    kind = F.when(only_last, "last").otherwise("full").alias("kind")
    unmatched = cut_lineage(unmatched.select("lookup_id", kind, F.when(only_last, spelling("last_name")).otherwise(spelling("name", "last_name")).alias("asked")))
    spelled = persons.select(*PERSON_KEY, F.inline(F.array(
        F.struct(F.lit("full").alias("kind"), spelling("name", "last_name").alias("known")),
        F.struct(F.lit("last").alias("kind"), spelling("last_name").alias("known")),
    )))
    # Of persons with one spelling, only the first k can be suggested.
    same = Window.partitionBy("kind", "known").orderBy("last_name", "name")
    spelled = cut_lineage(spelled.withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k).drop("place"))

    known, asked, found = spelled.select("kind", "known").distinct(), unmatched.select("kind", "asked").distinct(), None
    nearest = Window.partitionBy("kind", "asked").orderBy("distance", "last_name", "name")
    for most in (*DISTANCES, None):
        if most is None:  # unlike nearly everyone: no segment narrows the search
            pairs = _with_everyone(asked, known)
        else:
            pairs = _within(asked, known, most)
        ranked = pairs.join(spelled, ["kind", "known"]).withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        ranked = cut_lineage(ranked)
        enough = ranked.filter(F.col("rank") == k).select("kind", "asked")
        settled = ranked if most is None else ranked.join(enough, ["kind", "asked"], "left_semi")
        found = settled if found is None else found.unionByName(settled)
        asked = cut_lineage(asked.join(enough, ["kind", "asked"], "left_anti"))
        if asked.isEmpty():
            break
    return unmatched.join(found, ["kind", "asked"]).select("lookup_id", "rank", *PERSON_KEY, "distance")
