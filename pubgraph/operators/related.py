"""The publications whose texts are most alike, by an inverted index of champion lists.

A text is the vector of its words, each weighted by how often it occurs there and how rare it
is elsewhere, and scaled to length one. The index keeps for each word the texts in which it
weighs most. Each text looks up its heaviest words there and adds up the products of weights;
the best candidates are then compared exactly. Lists and look-ups have a fixed length, so the
work grows with the number of texts and a word that all texts hold costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubgraph.functions.cleaning import UNICODE_WHITESPACE_RUN
from pubgraph.session import cut_lineage

CHAMPIONS = 100
WORDS_LOOKED_UP = 10
CANDIDATES = 25


def word_weights(texts: DataFrame) -> DataFrame:
    """(id, word, weight) of each distinct word of a text; the weights of a text have length one."""
    words = texts.select("id", F.explode(F.split(F.lower("text"), UNICODE_WHITESPACE_RUN)).alias("word")).filter("word <> ''")
    counts = cut_lineage(words.groupBy("id", "word").agg(F.count(F.lit(1)).alias("n")))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    weight = F.col("n") * F.ln(F.lit(texts.count() + 1) / (F.col("texts") + 1))
    weighted = counts.join(holding, "word").select("id", "word", weight.alias("weight")).filter("weight > 0")
    length = weighted.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighted.join(length, "id").select("id", "word", (F.col("weight") / F.col("length")).alias("weight"))


def _top(table: DataFrame, n: int, group: str, order: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc(order), *[c for c in ("id", "other") if c in table.columns]))
    return table.withColumn("_place", place).filter(F.col("_place") <= n).drop("_place")


def _products(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The sum of products over the words that two vectors share, for each row of a batch."""
    for sides in batches:
        rows, words, weights = [], [], []
        for hashes, values in (sides[:2], sides[2:]):
            rows.append(np.repeat(np.arange(len(hashes)), hashes.value_lengths().to_numpy()))
            words.append(hashes.flatten().to_numpy())
            weights.append(values.flatten().to_numpy())
        row, word, weight = map(np.concatenate, (rows, words, weights))
        order = np.lexsort((word, row))
        row, word, weight = row[order], word[order], weight[order]
        shared = np.flatnonzero((row[1:] == row[:-1]) & (word[1:] == word[:-1]))
        yield pa.array(np.bincount(row[shared], weight[shared] * weight[shared + 1], len(sides[0])))


_products.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}


def most_alike(texts: DataFrame, k: int = 5) -> DataFrame:
    """(id, rank, other, similarity): up to ``k`` texts with a high cosine to each text, highest first.

    ``texts`` has id (unique) and text. The similarity is exact; the search is not, see the
    module's text. Texts that share no word are never alike.
    """
    weights = cut_lineage(word_weights(texts))
    champions = _top(weights, CHAMPIONS, "word", "weight").select("word", F.col("id").alias("other"), F.col("weight").alias("_weight"))
    looked_up = _top(weights, WORDS_LOOKED_UP, "id", "weight")
    partial = looked_up.join(champions, "word").filter("id <> other").groupBy("id", "other").agg(F.sum(F.col("weight") * F.col("_weight")).alias("partial"))
    candidates = _top(partial, CANDIDATES, "id", "partial").select("id", "other")

    vectors = cut_lineage(weights.groupBy("id").agg(F.collect_list(F.struct(F.xxhash64("word").alias("hash"), "weight")).alias("words")))
    other = vectors.select(F.col("id").alias("other"), F.col("words").alias("_words"))
    pairs = candidates.join(vectors, "id").join(other, "other")
    cosine = F.arrow_udf(_products, "double")(F.col("words.hash"), F.col("words.weight"), F.col("_words.hash"), F.col("_words.weight"))
    scored = pairs.select("id", "other", F.least(cosine, F.lit(1.0)).alias("similarity")).filter("similarity > 0")
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "other")))
    return ranked.filter(F.col("rank") <= k)
