"""Mixing sources to target weights by pivotal dependent rounding.

Every document starts with the same fractional number of copies as its source needs. Its
whole copies are certain; the rest is a probability. Two documents of a source with open
probabilities are paired, and one hands words to the other until one of them is certain to
be taken or left out. Which of the two moves happens is drawn so that each document keeps
its expected number of copies, while the expected words of the source never change. One
document stays open in the end, so a source misses its target by half a document at most.

Blocks of documents are rounded apart from each other. Each leaves at most one document
open, and those meet in the next level of a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubgraph.session import cut_lineage
from pubgraph.sources.records import rank_by_key

WHITE_SPACE = r"\x20\x09-\x0D"
ROWS_PER_BLOCK = 50_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float) -> DataFrame:
    """(source, source_size, target) from one row per source: (source, source_size).

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most_copies`` times its source's size;
    the excess goes to the other sources by weight, until no target is above. Only two
    sums reach the driver in each round, and each round settles one more source at least.
    """
    if share > most_copies:
        raise ValueError("the share can't be above the most copies of everything")
    ranked = rank_by_key(sizes.withColumn("_key", F.struct(F.col("source").isNull(), F.col("source"))), "_key", "_rank")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_copies))
    ranked = cut_lineage(ranked.select("source", "source_size", weight.alias("_weight"), limit.alias("_limit")))
    per_weight, full = 0.0, None
    while True:
        # Sources that the last level of words per unit of weight fills stay full.
        is_full = F.col("_weight") * F.lit(per_weight) >= F.col("_limit")
        n, fixed, open_weight, total = ranked.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("_limit"))), F.sum(F.when(~is_full, F.col("_weight"))), F.sum("source_size")
        ).first()
        if n == full or not open_weight:
            break
        full, per_weight = n, max(0.0, share * total - (fixed or 0.0)) / open_weight
    return ranked.select("source", "source_size", F.least("_limit", F.col("_weight") * F.lit(per_weight)).alias("target"))


def _round_block(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Pair the open documents of one block until at most one is left open."""
    rows = rows.sort_values(["_draw", "doc_id", "size"], kind="stable", ignore_index=True)
    chance, sizes = rows["_chance"].to_numpy(copy=True), rows["size"].to_numpy(float)
    draws = np.random.default_rng([seed, *(rows["_draw"].head(1).to_numpy() & 0xFFFFFFFF)]).random(len(rows))
    held = None
    for i in np.flatnonzero((chance > 0) & (chance < 1)):
        if held is None:
            held = i
            continue
        up = min((1 - chance[held]) * sizes[held], chance[i] * sizes[i])  # words from i to held
        down = min(chance[held] * sizes[held], (1 - chance[i]) * sizes[i])  # words from held to i
        words = up if draws[i] * (up + down) < down else -down
        moved = np.array([chance[held] + words / sizes[held], chance[i] - words / sizes[i]])
        moved[np.abs(moved) < 1e-9] = 0.0
        moved[np.abs(moved - 1) < 1e-9] = 1.0
        chance[held], chance[i] = moved
        held = next((j for j in (held, i) if 0 < chance[j] < 1), None)
    return rows.assign(_chance=chance)


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_copies: float = 2.0,
    seed: int = 1,
    fan_in: int = 1_000,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often to take each document.

    ``documents`` has doc_id, text and source. A null text has no words; a document without
    words is taken as often as its source's whole copies say. Repeated rows are rounded
    each by itself. The same table gives the same mix, however it is partitioned.
    """
    sized = cut_lineage(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, share, most_copies))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.xxhash64("doc_id", F.lit(seed))
    blocks = max(1, -(-sized.count() // ROWS_PER_BLOCK))
    rows = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("_whole", F.floor(copies))
        .withColumn("_chance", F.when(F.col("size") > 0, copies - F.col("_whole")).otherwise(F.lit(0.0)))
        .withColumn("_draw", draw)
        .withColumn("_block", F.pmod(F.shiftright(draw, 8), F.lit(blocks)))
    )
    settled = []
    while True:
        schema = rows.schema

        def rounded(block: pd.DataFrame) -> pd.DataFrame:
            return _round_block(block, seed)

        level = cut_lineage(rows.groupBy("source", "_block").applyInPandas(rounded, schema))
        is_open = (F.col("_chance") > 0) & (F.col("_chance") < 1)
        if blocks == 1:
            break
        settled.append(level.filter(~is_open))
        blocks = -(-blocks // fan_in)
        rows = level.filter(is_open).withColumn("_block", F.pmod("_block", F.lit(blocks)))
    # The last open document of a source is taken if that comes nearer to the target.
    settled.append(level.withColumn("_chance", (F.col("_chance") >= 0.5).cast("double")))
    whole = settled.pop()
    for part in settled:
        whole = whole.unionByName(part)
    return whole.select("doc_id", "source", "size", "source_size", "target", (F.col("_whole") + F.col("_chance")).cast("long").alias("copies"))
