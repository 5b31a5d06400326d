"""Joins that stay balanced when one key holds a large share of the rows.

A single volume DOI can be stamped on a tenth or more of all records. A plain shuffle
join sends every one of those rows to one task. Here the hot keys are found first from
the key column alone; rows with a hot key meet their (few) partner rows through a
broadcast, and only the remaining rows are shuffled on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubgraph.session import cut_lineage

# A key is hot when it holds at least this share of the rows, so at most
# 1 / HOT_SHARE keys are hot and the broadcast hot-key set is bounded.
HOT_SHARE = 0.002


def hot_keys(keys: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the rows ; at most 1 / share of them."""
    threshold = keys.count() * share
    return (
        keys.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= F.lit(threshold))
        .select(key)
    )


def join_unique_on_key(
    big: DataFrame, small: DataFrame, key: str, how: str = "inner", hot: DataFrame | None = None
) -> DataFrame:
    """Join ``big`` (possibly skewed on ``key``) to ``small`` (at most one row per key).

    ``how`` is ``inner`` or ``left``. The hot part of ``big`` joins a broadcast of the hot
    slice of ``small``, whose size is bounded by the number of hot keys; the rest joins
    by an ordinary shuffle. Rows with a null key, which match nothing, never enter a
    shuffle: a left join passes them through with null partner columns.
    """
    present = big.filter(F.col(key).isNotNull())
    if hot is None:
        hot = cut_lineage(hot_keys(present.select(key), key))
    hot = F.broadcast(hot)
    small_hot = F.broadcast(small.join(hot, key, "left_semi"))
    big_hot = present.join(hot, key, "left_semi").join(small_hot, key, how)
    big_cold = present.join(hot, key, "left_anti").join(small, key, how)
    out = big_hot.unionByName(big_cold)
    if how == "left":
        extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema.fields if f.name != key]
        out = out.unionByName(big.filter(F.col(key).isNull()).select("*", *extra))
    return out
