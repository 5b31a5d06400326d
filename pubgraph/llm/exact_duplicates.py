"""Exact duplicates by deterministic block naming.

A text without its white space is cut into blocks of fixed size. Equal blocks get the same
name and different blocks different names. Then pairs of adjacent names are named in the
same way, and so on, until one name is left for each document: two documents have the same
name exactly when they have the same text.

To name strings, each distinct string goes to the bucket of its 64-bit hash, the strings of
a bucket are sorted, and the name is the bucket with the place in that order. Almost every
bucket holds one string. Only strings in a later place need to be looked up when names are
given; the others are known by their bucket, so texts meet once, to be sorted, and are
never joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubgraph.session import cut_lineage

WHITE_SPACE = r"\x20\x09-\x0D"
BLOCK_CHARS = 16_384


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+", "")


def _name(strings: DataFrame, names: str, bucket: Callable[[Column], Column]) -> DataFrame:
    """Replace the array of strings in the column ``names`` by an array of their names.

    Strings that are not first in their bucket are rare with 64-bit buckets (one is expected
    among six billion distinct strings), so their places travel as literals.
    """
    distinct = strings.select(F.explode(names).alias("string")).select(bucket(F.col("string")).alias("bucket"), "string").distinct()
    shared = distinct.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = cut_lineage(shared.select("bucket"))
    if shared.isEmpty():
        return strings.withColumn(names, F.transform(names, lambda string: bucket(string).cast("string")))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("string"))
    later = distinct.join(shared, "bucket").select("string", place.alias("place")).filter("place > 1")
    places = F.create_map(*[F.lit(value) for row in later.collect() for value in row])

    def named(string: Column) -> Column:
        return F.concat_ws(".", bucket(string).cast("string"), places[string].cast("string"))

    return strings.withColumn(names, F.transform(names, named))


def exact_duplicates(
    documents: DataFrame, block_chars: int = BLOCK_CHARS, bucket: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): each document and its group of copies.

    Texts are equal when they are the same after deleting all white space; null counts as
    empty. Of equal texts the one with most code points stays, then the smallest doc_id;
    among rows that repeat a doc_id as well, all rows of the doc_id that stays are kept.
    ``text_sha256`` is the hash of the text without white space, for other systems to use;
    it takes no part in finding copies.
    """
    text = without_white_space(F.col("text"))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    names = documents.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), F.sha2(text, 256).alias("text_sha256"), blocks.alias("names"), F.size(blocks).alias("blocks")
    )
    names = cut_lineage(_name(names, "names", bucket))
    # Neighbours become one string, an odd last name stays alone; an empty text has no name.
    while names.filter(F.size("names") > 1).limit(1).count():
        pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("names"), F.lit(1)), F.lit(2)), lambda i: F.array_join(F.slice("names", i, 2), ","))
        several = _name(names.filter(F.size("names") > 1).withColumn("names", pairs), "names", bucket)
        names = cut_lineage(several.unionByName(names.filter(F.size("names") <= 1)))
    # Texts with equally many blocks were named in the same rounds, so their names compare.
    names = names.withColumn("name", F.coalesce(F.get("names", F.lit(0)), F.lit("")))
    groups = names.groupBy("blocks", "name").agg(
        F.min_by("doc_id", F.struct(-F.col("chars"), "doc_id")).alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return names.join(groups, ["blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
