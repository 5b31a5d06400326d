"""Removal of lines that other documents hold too, by sharded minimal perfect hashing.

The key of a line is the line without the white space at its ends, A-Z in lower case. Keys
that several documents hold are dealt to shards by hash. Each shard numbers its keys
without gaps by a minimal perfect hash function, and the numbers index compact arrays: a
fingerprint that tells strangers apart, the number of documents, and the first document.
Documents send the hashes of their lines to the shards, where they are looked up in these
arrays; lines are never joined with lines. A shard with a very common line gets copies of
its arrays, so that many tasks share its look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubgraph.llm.memo import small_batches
from pubgraph.session import cut_lineage

WHITE_SPACE = b" \t\n\x0b\f\r"
LEAST_CHARS = 10
LINES_PER_SHARD = 250_000


def _hash(line: bytes, least_chars: int) -> bytes:
    """128 bits for the key of a line, nothing for a key of fewer than ``least_chars``."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < least_chars or len(key) < 4 * least_chars and len(key.decode("utf-8", "replace")) < least_chars:
        return b""
    return xxhash.xxh3_128_digest(key)


def _as_pairs(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)


def line_hashes(text: Column, least_chars: int) -> Column:
    """The distinct keys of a text as two 64-bit numbers each."""

    def hashes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            found = [list({_hash(line, least_chars) for line in (text or b"").split(b"\n")} - {b""}) for text in texts.cast(pa.binary()).to_pylist()]
            pairs = _as_pairs([key for keys in found for key in keys])
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["high", "low"]))

    hashes_of.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(hashes_of, "array<struct<high: bigint, low: bigint>>")(text)


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Each level hashes the keys to a bitmap and keeps those that land on a bit alone; the
    others go to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, bitmaps: list[np.ndarray]):
        self.bitmaps = bitmaps
        self.numbers = [np.cumsum(bitmap, dtype=np.int64) - 1 for bitmap in bitmaps]

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, bits: int) -> np.ndarray:
        mixed = high.view(np.uint64) + (low.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(bits)).astype(np.int64)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        bitmaps = []
        while len(high):
            bits = 8 * -(-2 * len(high) // 8)
            places = cls._places(high, low, len(bitmaps), bits)
            bitmap = np.bincount(places, minlength=bits) == 1
            bitmaps.append(bitmap)
            high, low = high[~bitmap[places]], low[~bitmap[places]]
        return cls(bitmaps)

    def number(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's number; for keys that were not given to ``build``, any number or -1."""
        found = np.full(len(high), -1)
        open_keys, before = np.arange(len(high)), 0
        for level, (bitmap, numbers) in enumerate(zip(self.bitmaps, self.numbers)):
            places = self._places(high[open_keys], low[open_keys], level, len(bitmap))
            hit = bitmap[places]
            found[open_keys[hit]] = before + numbers[places[hit]]
            open_keys, before = open_keys[~hit], before + numbers[-1] + 1
        return found


_ARRAYS = "bitmaps array<binary>, fingerprints binary, documents binary, firsts binary"


def _build_shard(keys: pd.DataFrame) -> pd.DataFrame:
    high, low = keys["high"].to_numpy(), keys["low"].to_numpy()
    hashing = PerfectHash.build(high, low)
    order = np.argsort(hashing.number(high, low))
    arrays = {name: [keys[column].to_numpy()[order].tobytes()] for name, column in (("fingerprints", "low"), ("documents", "documents"), ("firsts", "first"))}
    bitmaps = [[np.packbits(bitmap).tobytes() for bitmap in hashing.bitmaps]]
    return pd.DataFrame({"shard": keys["shard"].head(1), "bitmaps": bitmaps, **arrays})


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted: the arrays of a shard, then the look-ups in them."""
    hashing = fingerprints = firsts = None
    for batch in batches:
        high, low, doc_ids = (batch.column(name).fill_null(0).to_numpy() for name in ("high", "low", "doc_id"))
        arrays = batch.column("arrays")
        starts = np.flatnonzero(arrays.is_valid().to_numpy(zero_copy_only=False)).tolist()
        for start, end in zip([None, *starts], [*starts, len(batch)]):
            if start is not None:
                shard = arrays[start].as_py()
                hashing = PerfectHash([np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool) for bitmap in shard["bitmaps"]])
                fingerprints, firsts = (np.frombuffer(shard[name], np.int64) for name in ("fingerprints", "firsts"))
            rows = slice(0 if start is None else start + 1, end)
            if hashing is None or rows.start == rows.stop:
                continue
            number = hashing.number(high[rows], low[rows])
            repeated = (number >= 0) & (fingerprints[number] == low[rows]) & (firsts[number] < doc_ids[rows])
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[rows][repeated]), pa.array(high[rows][repeated])], ["doc_id", "high"])


def repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS, lines_per_shard: int = LINES_PER_SHARD) -> DataFrame:
    """(doc_id, repeated): for documents that hold lines of a smaller doc_id, their hashes."""
    lines = cut_lineage(documents.select("doc_id", F.inline(line_hashes(F.col("text"), least_chars))))
    shards = max(1, lines.count() // lines_per_shard)
    keys = (
        lines.groupBy("high", "low")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
        .withColumn("shard", F.pmod("high", F.lit(shards)))
    )
    tables = cut_lineage(keys.groupBy("shard").applyInPandas(_build_shard, f"shard bigint, {_ARRAYS}"))
    # Common lines make a shard's look-ups many; the copies of its arrays follow their number.
    copies = keys.groupBy("shard").agg((1 + F.floor(F.sum("documents") / lines_per_shard)).alias("copies"))
    copies = cut_lineage(copies)
    arrays = F.struct("bitmaps", "fingerprints", "firsts")
    to_copies = tables.join(copies, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), arrays.alias("arrays")
    )
    look_ups = (
        lines.withColumn("shard", F.pmod("high", F.lit(shards)))
        .join(copies, "shard")
        .withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies"))
        .drop("copies")
    )
    found = (
        look_ups.unionByName(to_copies, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("arrays").isNull())
        .mapInArrow(_look_up, "doc_id bigint, high bigint")
    )
    return found.groupBy("doc_id").agg(F.collect_set("high").alias("repeated"))


def _keep_lines(least_chars: int):
    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeated in (few for sides in batches for few in zip(*(small_batches([side]) for side in sides))):
            rows = []
            for text, hashes in zip(texts.cast(pa.binary()).to_pylist(), repeated.to_pylist()):
                lines = (text or b"").split(b"\n")
                keep = lines
                if hashes:
                    gone = {int(key).to_bytes(8, "little", signed=True) for key in hashes}
                    keep = [line for line in lines if _hash(line, least_chars)[:8] not in gone]
                rows.append((b"\n".join(keep), len(lines), len(lines) - len(keep)))
            text, n_lines, n_dropped = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"]
            )

    kept.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(kept, "struct<text: string, n_lines: bigint, n_dropped: bigint>")


def drop_repeated_lines(
    documents: DataFrame, least_chars: int = LEAST_CHARS, lines_per_shard: int = LINES_PER_SHARD, result: str = "lines"
) -> DataFrame:
    """The documents, with a column ``result``: (text, n_lines, n_dropped) of each.

    Lines whose key has at least ``least_chars`` characters and stands in several documents
    are dropped everywhere but in the smallest doc_id that holds it. Null and empty texts
    have one empty line, which stays. Rows that repeat a doc_id count as one document.
    """
    found = repeated_lines(documents, least_chars, lines_per_shard).withColumnRenamed("doc_id", "_doc_id")
    joined = documents.join(found, documents["doc_id"] == found["_doc_id"], "left")
    lines = _keep_lines(least_chars)(documents["text"], found["repeated"])
    return joined.select(*[documents[name] for name in documents.columns if name != result], lines.alias(result))
