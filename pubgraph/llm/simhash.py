"""Near duplicates by SimHash fingerprints and a table of their near neighbours.

Each bit of a fingerprint tells what most of a text's runs of three words have in the same
bit of their hashes, so alike texts differ in few bits. Two fingerprints of 64 bits that
differ in one or two bits have a fingerprint in common that differs from each of them in one
bit at most. So every distinct fingerprint is entered in a table under itself and, segment by
segment, under all values that change one bit of the segment. Entries under one key are
linked, and a chain of links makes a component.

A key has at most 65 entries, however many near copies a text has. Tables that are addressed
by one segment alone would bring all fingerprints of a group of near copies together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pubgraph.llm.memo import small_batches
from pubgraph.operators.components import component_labels
from pubgraph.operators.skew import join_unique_on_key
from pubgraph.session import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
RUNS_AT_ONCE = 65_536
SEGMENTS, SEGMENT_BITS = 4, 16


def fingerprint(text: bytes | None) -> int:
    """64 bits, each set if more than half of the hashed runs of words have it set.

    Words are split at ASCII white space, A-Z in lower case. Fewer words than a run are one
    run; a text without words has no bit set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    runs = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, runs, RUNS_AT_ONCE):
        end = min(start + RUNS_AT_ONCE, runs)
        joined = map(b" ".join, zip(*(words[start + i : end + i] for i in range(width))))
        hashes = np.fromiter((xxh64_intdigest(run, HASH_SEED) for run in joined), ">u8", end - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > runs).tobytes())


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text as a signed number with the same 64 bits."""

    def printed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            prints = [fingerprint(text) for text in texts.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    printed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(printed, "bigint")(text)


def _with_one_bit_changed(print_: Column, segment: int) -> list[Column]:
    bits = range(segment * SEGMENT_BITS, (segment + 1) * SEGMENT_BITS)
    return [print_.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in bits]


def near_links(prints: DataFrame) -> DataFrame:
    """(src, dst): links that connect all distinct ``print`` values two or fewer bits apart."""
    own = F.col("print")
    keys = [own, *[key for segment in range(SEGMENTS) for key in _with_one_bit_changed(own, segment)]]
    entries = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    first = F.min("print").over(Window.partitionBy("key"))
    links = entries.select(F.col("print").alias("src"), first.alias("dst")).filter("src <> dst")
    return links.filter(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= 2).distinct()


def simhash_components(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id): near duplicates share the smallest doc_id among them.

    A component holds all documents that chains of fingerprints, each two or fewer bits from
    the next, connect. Null texts count as empty; all texts without words are copies of each
    other. Rows without a doc_id connect others but name no component, so ``component_id`` is
    null where no member has one. Rows that repeat a doc_id each get their own row.
    """
    printed = cut_lineage(documents.select("doc_id", fingerprints(F.col("text")).alias("print")))
    prints = cut_lineage(printed.groupBy("print").agg(F.min("doc_id").alias("first")))
    labels = component_labels(near_links(prints.select("print"))).withColumnRenamed("id", "print")
    placed = cut_lineage(prints.join(labels, "print", "left").withColumn("rep", F.coalesce("rep", "print")))
    names = placed.groupBy("rep").agg(F.min("first").alias("component_id"))
    found = join_unique_on_key(printed, placed.select("print", "rep").join(names, "rep").drop("rep"), "print")
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
