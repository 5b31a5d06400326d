"""Draw documents that are distributed like a target: importance resampling with exact top-k.

The features of a text are its runs of one to three words, counted in hashed buckets. A
bucket's gain is the logarithm of how much more common it is in the target than among the
documents, and the weight of a document is the sum of gains over its features. Adding Gumbel
noise, which depends on the doc_id and a seed only, and taking the k highest scores draws k
documents without replacement by weight.

The k-th highest score is found without sorting all rows. Every task tells the middle of its
rows, and the median of these middles, weighted by the rows behind them, is the next pivot.
At least an eighth of the rows lie on each side of it, so each round discards that share, and
counting the rows above the pivot tells which side. Only the winners are sorted at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubgraph.llm.memo import small_batches
from pubgraph.llm.words import words_of
from pubgraph.session import cut_lineage
from pubgraph.sources.records import rank_by_key

BUCKETS = 10_000
LONGEST_RUN = 3
WORDS_AT_ONCE = 65_536
LAST = 2**63 - 1


def feature_buckets(words: list[bytes], buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The bucket of every run of one to three words, for a stretch of the text at a time."""
    for start in range(0, len(words), WORDS_AT_ONCE):
        stretch = words[start : start + WORDS_AT_ONCE + LONGEST_RUN - 1]
        hashes = [list(map(crc32, stretch[:WORDS_AT_ONCE]))]
        following = [b" " + word for word in stretch]
        for n in range(1, LONGEST_RUN):
            hashes.append(list(map(crc32, following[n:], hashes[-1])))  # each run goes on from the shorter one
        yield np.fromiter(chain(*hashes), np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall in each bucket; one number each reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for few in small_batches([batch.column(0)]):
                for text in few.cast(pa.binary()).to_pylist():
                    for found in feature_buckets(words_of(text), buckets):
                        counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the documents."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_documents / ((s + 1.0) * all_target) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def weigh(text: Column, gains: np.ndarray) -> Column:
    """(n_words, n_features, weight) of each text."""

    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            rows = []
            for text in texts.cast(pa.binary()).to_pylist():
                words = words_of(text)
                found = [(len(part), gains[part].sum()) for part in feature_buckets(words, len(gains))]
                rows.append((len(words), *np.sum(found or [(0, 0)], axis=0)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays(list(map(pa.array, columns)), ["n_words", "n_features", "weight"])

    weighed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(weighed, "struct<n_words: bigint, n_features: bigint, weight: bigint>")(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel number that depends on the seed and the doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def _middle(middles: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The weighted median of (high, low, rows), with all rows."""
    middles = sorted(middles)
    reached = np.cumsum([rows for _, _, rows in middles])
    high, low, _ = middles[int(np.searchsorted(reached, reached[-1] / 2))]
    return high, low, int(reached[-1])


def _tally(pivot: tuple[int, int]):
    """A function that tells a task's number of rows above, at and below ``pivot``, and their middles."""

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middles: dict[int, list] = {1: [], 0: [], -1: []}
        for batch in batches:
            high, low = (batch.column(name).to_numpy() for name in ("high", "low"))
            sides = np.where(high == pivot[0], (low > pivot[1]).astype(int) - (low < pivot[1]), np.where(high > pivot[0], 1, -1))
            for side, found in middles.items():
                rows = np.flatnonzero(sides == side)
                if len(rows):
                    middle = rows[np.lexsort((low[rows], high[rows]))[len(rows) // 2]]
                    found.append((int(high[middle]), int(low[middle]), len(rows)))
        told = [(side, *_middle(found)) for side, found in middles.items() if found]
        columns = list(zip(*told)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["side", "high", "low", "n"])

    return tallied


def kth_highest(keys: DataFrame, k: int) -> tuple[int, int]:
    """The k-th highest of the keys (high, low), of which there are at least k; k is 1 or more.

    One row a task and side reaches the driver in each round. Once three quarters of the
    stored rows are discarded, the others are stored anew, so all rounds together read
    little more than the first few.
    """
    pivot, stored = (LAST, LAST), None
    while True:
        tallies = keys.mapInArrow(_tally(pivot), "side bigint, high bigint, low bigint, n bigint").collect()
        middles = {side: [(row["high"], row["low"], row["n"]) for row in tallies if row["side"] == side] for side in (1, 0, -1)}
        above, equal = (sum(n for _, _, n in middles[side]) for side in (1, 0))
        if above < k <= above + equal:
            return pivot
        side = 1 if k <= above else -1
        k -= 0 if side == 1 else above + equal
        high, low = F.col("high"), F.col("low")
        higher = (high > pivot[0]) | (high == pivot[0]) & (low > pivot[1])
        lower = (high < pivot[0]) | (high == pivot[0]) & (low < pivot[1])
        keys = keys.filter(higher if side == 1 else lower)
        *pivot, left = _middle(middles[side])
        stored = stored or left
        if left < stored / 4:
            keys, stored = cut_lineage(keys), left


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank): ``percent`` of the documents, drawn like ``target``.

    ``target`` has a column ``text``. Only documents of ``least_words`` or more can be drawn;
    ``rank`` numbers the drawn ones from the highest score, and is null for all others. Equal
    scores are ranked by doc_id. Null and empty texts have no features and weigh nothing; a
    missing doc_id counts as the largest. Each row is a document, repeated ones too.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    scored = documents.select("doc_id", weigh(F.col("text"), gains).alias("found")).select("doc_id", "found.*")
    scored = cut_lineage(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))

    tie = F.coalesce("doc_id", F.lit(LAST))
    open_to_draw = scored.filter(F.col("n_words") >= least_words)
    drawn = open_to_draw.count() * percent // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    high, low = kth_highest(open_to_draw.select(F.col("score").alias("high"), F.bitwise_not(tie).alias("low")), drawn)
    wins = (F.col("n_words") >= least_words) & ((F.col("score") > high) | (F.col("score") == high) & (F.bitwise_not(tie) >= low))
    ranked = rank_by_key(scored.filter(wins).withColumn("_key", F.struct(-F.col("score"), tie)), "_key").drop("_key")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return scored.filter(~wins).withColumn("rank", F.lit(None).cast("bigint")).unionByName(ranked)
