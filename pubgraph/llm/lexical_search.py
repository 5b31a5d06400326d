"""Ranked lexical search with a sharded index and Block-Max MaxScore.

The index cuts the documents into shards. For each word of a shard it keeps the documents
that hold it with what the word is worth there, its impact. A list is cut into blocks of
neighbouring documents; each block is compressed and states the best impact in it.

A search goes through a shard one stretch of documents at a time, and keeps the best scores.
Words whose best impacts in the whole shard, taken together, can't lift a document among the
best are not essential: documents that hold only such words are never looked at. The
essential lists are added up first. A block of another list is decompressed only if the best
impacts of the blocks that are still closed could lift one of the documents found. The best
documents of all shards are merged at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubgraph.llm.memo import small_batches
from pubgraph.llm.words import words_of
from pubgraph.session import cut_lineage

DOCUMENTS_A_BLOCK = 2_048
DOCUMENTS_A_SHARD = 32_768
WORDS_A_SHARD = 4_000_000  # bounds the memory of a task
ITEMS_AT_ONCE = 256
MERGED_APART = 1_024

DOC_IDS = b""  # in place of a word: this row of the index holds the shard's doc_ids


@dataclass(frozen=True)
class Index:
    """``rows``: (shard, term, n, best, blocks) of every word of every shard; ``documents`` with words."""

    rows: DataFrame
    documents: int
    documents_a_block: int


def _words(text: F.Column) -> F.Column:
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            yield pa.array([words_of(text) for text in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))

    listed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(listed, "array<binary>")(text)


def count_words(text: F.Column) -> F.Column:
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            yield pa.array([len(words_of(text)) for text in texts.cast(pa.binary()).to_pylist()], pa.int64())

    counted.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(counted, "bigint")(text)


def impacts(tf: np.ndarray, n_words: int, documents: int, words: int) -> np.ndarray:
    """What words that occur ``tf`` times are worth in a document of ``n_words``: below a million."""
    length = 50 + 50 * n_words * documents // words  # 100 for a text of average length
    return 1_000_000_000 * tf // (1000 * tf + 20 * length)


class _Shard:
    """Documents that are about to be indexed together."""

    def __init__(self, documents: int, words: int, documents_a_block: int):
        self.documents, self.words, self.documents_a_block = documents, words, documents_a_block
        self.numbers: dict[bytes, int] = {}
        self.doc_ids: list[int] = []
        self.terms: list[np.ndarray] = []
        self.impacts: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, words: list[bytes]) -> None:
        numbers = self.numbers
        terms = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
        terms, tf = np.unique(terms, return_counts=True)
        self.doc_ids.append(doc_id)
        self.terms.append(terms)
        self.impacts.append(impacts(tf, len(words), self.documents, self.words))
        self.size += len(words)

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """The doc_ids in order, then one row for each word with the blocks of its list."""
        order = np.argsort(self.doc_ids, kind="stable")
        places = np.repeat(np.argsort(order), [len(terms) for terms in self.terms])
        terms, values = np.concatenate(self.terms), np.concatenate(self.impacts)
        by_term = np.lexsort((places, terms))
        terms, places, values = terms[by_term], places[by_term], values[by_term]
        numbers = places // self.documents_a_block
        starts = np.flatnonzero((np.diff(terms, prepend=-1) != 0) | (np.diff(numbers, prepend=-1) != 0))
        ends = np.append(starts[1:], len(terms))
        postings = np.stack([places % self.documents_a_block, values], axis=1).astype("<u4")
        packed = [zlib.compress(postings[start:end].T.tobytes(), 1) for start, end in zip(starts.tolist(), ends.tolist())]
        best = np.maximum.reduceat(values, starts)
        blocks = pa.StructArray.from_arrays([pa.array(numbers[starts], pa.int32()), pa.array(best), pa.array(packed, pa.binary())], _BLOCK)
        # Words are numbered without gaps, so each has its blocks and postings in a row.
        first_block = np.searchsorted(terms[starts], np.arange(len(self.numbers) + 1))
        n = np.diff(np.append(starts, len(terms))[first_block])
        names, best_of_term = list(self.numbers), np.maximum.reduceat(best, first_block[:-1])
        doc_ids = np.array(self.doc_ids, np.int64)[order].tobytes()
        yield _index_rows(shard, [DOC_IDS], [len(order)], [0], pa.array([[{"number": 0, "best": 0, "postings": doc_ids}]], pa.list_(blocks.type)))
        for at in range(0, len(names), 4_096):
            some = slice(at, at + 4_096)
            bounds = first_block[at : at + 4_097]
            lists = pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), blocks[bounds[0] : bounds[-1]])
            yield _index_rows(shard, names[some], n[some], best_of_term[some], lists)


_BLOCK = ["number", "best", "postings"]
_INDEX = "shard bigint, term binary, n bigint, best bigint, blocks array<struct<number: int, best: bigint, postings: binary>>"


def _index_rows(shard: int, terms: list[bytes], n, best, blocks: pa.Array) -> pa.RecordBatch:
    columns = [pa.array([shard] * len(terms), pa.int64()), pa.array(terms, pa.binary()), pa.array(n, pa.int64()), pa.array(best, pa.int64()), blocks]
    return pa.RecordBatch.from_arrays(columns, ["shard", "term", "n", "best", "blocks"])


def build_index(documents: DataFrame, documents_a_block: int = DOCUMENTS_A_BLOCK, documents_a_shard: int = DOCUMENTS_A_SHARD) -> Index:
    """Index the words of all texts. Rows without a doc_id can't be found and are left out."""
    documents = documents.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    n_documents, n_words = documents.select(count_words(F.col("text")).alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        shard = _Shard(n_documents, n_words, documents_a_block)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                if words := words_of(text.as_py()):
                    shard.add(doc_id, words)
                if shard.size >= WORDS_A_SHARD or len(shard.doc_ids) >= documents_a_shard:
                    yield from shard.rows(number)
                    number, shard = number + 1, _Shard(n_documents, n_words, documents_a_block)
        if shard.doc_ids:
            yield from shard.rows(number)

    return Index(cut_lineage(documents.mapInArrow(indexed, _INDEX)), n_documents, documents_a_block)


class _Ranking:
    """The best documents of one item in a shard so far."""

    def __init__(self, item_id: int | None, lists: list[tuple[int, int, dict]], k: int, documents_a_block: int):
        self.item_id, self.k, self.documents_a_block = item_id, k, documents_a_block
        self.lists = sorted(lists, key=lambda one: one[0] * one[1])  # (weight, best impact, blocks) by upper bound
        self.reach = np.cumsum([weight * best for weight, best, _ in self.lists])
        self.scores, self.places = np.empty(0, np.int64), np.empty(0, np.int64)
        self.least = 0  # only higher scores can still change the ranking

    def look_through(self, number: int, opened: dict) -> None:
        """Score the documents of one stretch that can be among the best."""
        blocks = [(weight, blocks[number]) for weight, _, blocks in self.lists if number in blocks]
        not_essential = int(np.searchsorted(self.reach, self.least, side="right"))
        essential = [(weight, blocks[number]) for weight, _, blocks in self.lists[not_essential:] if number in blocks]
        closed = blocks[: len(blocks) - len(essential)]
        hidden = sum(weight * best for weight, (best, _) in closed)
        if not essential or hidden + sum(weight * best for weight, (best, _) in essential) <= self.least:
            return
        scores = np.zeros(self.documents_a_block, np.int64)
        for weight, (_, packed) in essential:
            places, values = _open(packed, opened)
            scores[places] += weight * values
        found = np.flatnonzero(scores)
        for weight, (best, packed) in reversed(closed):
            found = found[scores[found] + hidden > self.least]
            if not len(found):
                return
            places, values = _open(packed, opened)
            scores[places] += weight * values
            hidden -= weight * best
        found = found[scores[found] > self.least]
        scores = np.concatenate([self.scores, scores[found]])
        places = np.concatenate([self.places, found + number * self.documents_a_block])
        best = np.lexsort((places, -scores))[: self.k]
        self.scores, self.places = scores[best], places[best]
        if len(best) == self.k:
            self.least = int(self.scores[-1])


def _open(packed: bytes, opened: dict) -> tuple[np.ndarray, np.ndarray]:
    """Places and impacts of a block; the items of a stretch share what one of them opened."""
    if packed not in opened:
        places, values = np.frombuffer(zlib.decompress(packed), "<u4").astype(np.int64).reshape(2, -1)
        opened[packed] = places, values
    return opened[packed]


def _search_shard(k: int, documents_a_block: int):
    """Find the ``k`` best documents of one shard for each of some items."""

    def searched(rows: pa.Table, items: pa.Table) -> pa.Table:
        lists, doc_ids = {}, np.empty(0, np.int64)
        for term, best, blocks in zip(*(rows[name].to_pylist() for name in ("term", "best", "blocks"))):
            if term == DOC_IDS:
                doc_ids = np.frombuffer(blocks[0]["postings"], np.int64)
            else:
                lists[term] = best, {block["number"]: (block["best"], block["postings"]) for block in blocks}
        rankings = [
            _Ranking(item_id, [(word["weight"], *lists[word["term"]]) for word in words if word["term"] in lists], k, documents_a_block)
            for item_id, words in zip(items["item_id"].to_pylist(), items["words"].to_pylist())
        ]
        for number in range(-(-len(doc_ids) // documents_a_block)):
            opened: dict = {}
            for ranking in rankings:
                ranking.look_through(number, opened)
        item_ids = [ranking.item_id for ranking in rankings for _ in ranking.scores]
        places = np.concatenate([np.empty(0, np.int64), *(ranking.places for ranking in rankings)])
        scores = np.concatenate([np.empty(0, np.int64), *(ranking.scores for ranking in rankings)])
        return pa.table({"item_id": pa.array(item_ids, pa.int64()), "doc_id": doc_ids[places], "score": scores})

    return searched


def _best(found: DataFrame, k: int, *groups: F.Column | str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(index: Index, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores for each item.

    ``items`` has item_id and text. A document's score sums, over the distinct words of the
    item, the word's weight times its impact in the document; rare words weigh more. Only
    scores above 0 are returned, and equal ones are ranked by doc_id. Items with null or empty
    texts find nothing; rows that repeat an item_id are one item with the words of all.
    """
    words = items.select(F.col("item_id").cast("bigint"), F.explode(_words(F.col("text"))).alias("term")).distinct()
    words = cut_lineage(words)
    blocks = 1 + words.select("item_id").distinct().count() // ITEMS_AT_ONCE
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block")
    wanted = words.select(block, "term").distinct()
    wanted = wanted.unionByName(wanted.select("block", F.lit(DOC_IDS).alias("term")).distinct())
    rows = cut_lineage(index.rows.join(wanted, "term"))

    holding = rows.groupBy("term", "shard").agg(F.max("n").alias("n")).groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * index.documents + 2) / (2 * F.col("df") + 1)))
    weighted = words.join(holding, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("words"))
    shards = rows.filter(F.col("term") == F.lit(DOC_IDS)).select(F.col("shard").alias("_shard"), F.col("block").alias("_block"))
    asked = weighted.withColumn("_block", block).join(shards, "_block")

    groups = rows.groupBy("shard", "block").cogroup(asked.groupBy("_shard", "_block"))
    found = groups.applyInArrow(_search_shard(k, index.documents_a_block), "item_id bigint, doc_id bigint, score bigint")
    # First among some of the documents found, so that no task gets the finds of all shards.
    found = _best(found.withColumn("_some", F.pmod(F.xxhash64("doc_id"), F.lit(MERGED_APART))), k, "item_id", "_some")
    return _best(found, k, "item_id").select("item_id", "rank", "doc_id", "score")
