"""Near duplicates by DartMinHash signatures and banded joins.

A text is the bag of its runs of five words. A run that occurs n times has a region of n
cells, so the similarity of two texts, the weighted Jaccard index of their bags, is that of
their sets of cells. Every cell throws the same sequence of darts in every text. A dart has
an arrival time and hits one coordinate of the signature, where the earliest arrival stays.
A text only throws the darts that arrive before its coordinates are expected to be full, so
the work follows the text and the signature added, not multiplied.

Texts that agree in a band of coordinates share a bucket. Copies are grouped first, and one
of them stands for all. Every text is compared with a central text of its buckets, which
settles a large group of near copies with about one comparison a text. Where it leaves a
bucket in several classes, its texts are compared across classes too, so that no link
between classes is lost. As most of these texts are a little less alike than asked for,
short sketches of them are compared first, in blocks of bounded size, and only pairs whose
sketches are alike enough become rows and have their cells compared. The number of sketches
compared still grows with the square of a group whose texts nothing links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubgraph.llm.memo import Memo, small_batches
from pubgraph.operators.components import component_labels
from pubgraph.session import cut_lineage

WORDS = 5
SIMILARITY = 0.8
BANDS = 32
ROWS = 6  # a pair of similarity 0.8 misses all 32 bands of 6 once in 17,000 times
CELLS_AT_ONCE = 65_536
SKETCH_BITS = 2_048
BLOCK = 1_024  # texts of a bucket whose sketches meet those of as many others in one task

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_cells(words: list[str], hashes: Memo, n: int) -> np.ndarray:
    """One number for each run of ``n`` words and occurrence; fewer words are one run."""
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = _mix(runs + values[i : i + len(runs)] + _STEP)
    runs.sort()
    first = np.concatenate([[True], runs[1:] != runs[:-1]])
    if not first.all():
        at = np.arange(len(runs))
        runs = _mix(runs + (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64) * _STEP)
    return runs


def dart_signature(cells: np.ndarray, size: int) -> np.ndarray:
    """The earliest arrival in each of ``size`` coordinates, for at least one cell."""
    until = size * (np.log(size) + 2) / len(cells)
    while True:
        earliest = np.full(size, np.inf)
        for start in range(0, len(cells), CELLS_AT_ONCE):
            active = cells[start : start + CELLS_AT_ONCE]
            arrived, thrown, at_once = np.zeros(len(active)), 0, int(min(until, 64)) + 2
            while len(active):
                darts = _mix(active[:, None] + np.arange(thrown + 1, thrown + at_once + 1, dtype=np.uint64) * _STEP)
                waits = -np.log(((darts >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
                waits[:, 0] += arrived
                arrivals = waits.cumsum(axis=1)
                hit = arrivals <= until
                np.minimum.at(earliest, (_mix(darts[hit]) % np.uint64(size)).astype(np.int64), arrivals[hit])
                more = hit[:, -1]
                active, arrived, thrown = active[more], arrivals[more, -1], thrown + at_once
        if np.isfinite(earliest).all():
            return earliest
        until *= 2


def _band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    rows = signature.view(np.uint64).reshape(bands, -1)
    mixed = np.arange(bands, dtype=np.uint64)
    for column in rows.T:
        mixed = _mix(mixed + column + _STEP)
    return mixed.view(np.int64)


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _word_hashes() -> Memo:
    return Memo(lambda word: xxhash.xxh3_64_intdigest(word.encode()))


def signatures(text: Column, n: int, bands: int, rows: int) -> Column:
    """(words, buckets): a hash of the whole sequence of words, and one of every band."""

    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _word_hashes()
        for texts in small_batches(batches):
            keys, buckets, ends = [], [np.empty(0, np.int64)], [0]
            for text in texts.to_pylist():
                words = _words(text)
                cells = word_cells(words, hashes, n)
                hashes.trim()
                keys.append(xxhash.xxh3_128_digest(" ".join(words).encode()))
                if len(cells):
                    buckets.append(_band_hashes(dart_signature(cells, bands * rows), bands))
                ends.append(ends[-1] + (bands if len(cells) else 0))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(buckets)))
            yield pa.StructArray.from_arrays([pa.array(keys, pa.binary()), lists], ["words", "buckets"])

    signed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(signed, "struct<words: binary, buckets: array<bigint>>")(text)


def all_cells(text: Column, n: int) -> Column:
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _word_hashes()
        for texts in small_batches(batches):
            cells = [word_cells(_words(text), hashes, n).view(np.int64) for text in texts.to_pylist()]
            hashes.trim()
            ends = np.cumsum([0, *map(len, cells)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*cells, np.empty(0, np.int64)])))

    listed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(listed, "array<bigint>")(text)


def sketch(cells: np.ndarray) -> bytes:
    """One bit for each of ``SKETCH_BITS`` coordinates of a longer signature.

    Two texts agree in a bit if they agree in the coordinate, and else half of the time.
    """
    arrivals = dart_signature(cells, SKETCH_BITS).view(np.uint64)
    return np.packbits((_mix(arrivals + _STEP) & np.uint64(1)).astype(bool)).tobytes()


def sketches(cells: Column) -> Column:
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in small_batches(batches):
            yield pa.array([sketch(cells.values.to_numpy().view(np.uint64)) for cells in lists], pa.binary())

    sketched.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(sketched, "binary")(cells)


def differing_bits(similarity: float) -> int:
    """In how many bits sketches of texts so similar differ at most, but for one pair in 30,000."""
    share = (1 - similarity) / 2
    return int(SKETCH_BITS * share + 4 * (SKETCH_BITS * share * (1 - share)) ** 0.5)


def _alike_across(placed: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """Pairs (src, dst) of a bucket, in different classes, whose sketches are alike.

    One of the two is apart from the centre of the bucket. Each block of such texts meets
    each block of the bucket's texts in a group of its own.
    """
    apart = F.col("id_class") != F.col("centre_class")
    placed = placed.join(placed.filter(apart).select("bucket").distinct(), "bucket", "left_semi").filter("id <> centre")
    drawn = cells.join(placed.select("id").distinct(), "id", "left_semi").select("id", sketches(F.col("cells")).alias("sketch"))
    blocks = F.ceil(F.col("n") / BLOCK)
    own, every = F.pmod(F.xxhash64("id"), blocks), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    placed = placed.join(cut_lineage(drawn), "id")
    told = ["bucket", "id", "id_class", "sketch"]
    asking = placed.filter(apart).select(*told, F.lit(True).alias("asks"), own.alias("block"), every.alias("other"))
    asked = placed.select(*told, F.lit(False).alias("asks"), every.alias("block"), own.alias("other"))
    most = differing_bits(similarity)

    def compared(group: pa.Table) -> pa.Table:
        ids, classes, asks = (group[name].to_numpy() for name in ("id", "id_class", "asks"))
        bits = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        others, found = np.flatnonzero(~asks), [np.empty((2, 0), np.int64)]
        for at in np.flatnonzero(asks):
            near = others[classes[others] != classes[at]]
            near = ids[near[np.bitwise_count(bits[near] ^ bits[at]).sum(axis=1) <= most]]
            found.append(np.stack([np.maximum(near, ids[at]), np.minimum(near, ids[at])]))
        return pa.table(dict(zip(("src", "dst"), np.concatenate(found, axis=1))))

    pairs = asking.unionByName(asked).groupBy("bucket", "block", "other").applyInArrow(compared, "src bigint, dst bigint")
    return cut_lineage(pairs.distinct())


def _links(pairs: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """The pairs (src, dst) whose texts are at least so similar."""
    left = cells.select(F.col("id").alias("src"), F.col("cells").alias("left"))
    right = cells.select(F.col("id").alias("dst"), F.col("cells").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    smaller, larger = F.least(F.size("left"), F.size("right")), F.greatest(F.size("left"), F.size("right"))
    alike = F.when(smaller >= similarity * larger, both >= similarity * (smaller + larger - both))
    return cut_lineage(pairs.join(left, "src").join(right, "dst").filter(alike).select("src", "dst"))


def _with_centres(members: DataFrame) -> DataFrame:
    """Buckets with several texts: (id, bucket, n, centre, weight).

    The centre of a bucket is its text that shares buckets with most others. In a group of
    near copies that is the text from which most of them differ least.
    """
    shared = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    members = cut_lineage(members.join(shared.filter("first < last").select("bucket", "n"), "bucket"))
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    centres = members.join(weights, "id").groupBy("bucket").agg(
        F.max("weight").alias("weight"), F.max_by("id", F.struct("weight", -F.col("id"))).alias("centre")
    )
    return cut_lineage(members.join(centres, "bucket"))


def _pairs(table: DataFrame, one: str, other: str) -> DataFrame:
    pairs = table.select(F.greatest(one, other).alias("src"), F.least(one, other).alias("dst"))
    return pairs.filter("src <> dst").distinct()


def _classified(table: DataFrame, links: DataFrame, *names: str) -> DataFrame:
    """Add for each id column the class that the links so far give it."""
    labels = component_labels(links)
    for name in names:
        own = labels.select(F.col("id").alias(name), "rep")
        table = table.join(own, name, "left").withColumn(f"{name}_class", F.coalesce("rep", name)).drop("rep")
    return table


def near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """(doc_id, class_id, copy_of): the class of near duplicates of every document.

    Texts are compared by their words in lower case, split at white space. Two documents
    are in one class if a chain of texts, each at least ``similarity`` alike to the next,
    leads from one to the other. ``class_id`` is the smallest doc_id of the class,
    ``copy_of`` the smallest with the same sequence of words. Texts without words, null ones
    too, are copies of each other. Rows that repeat a doc_id count as one document.
    """
    signed = cut_lineage(documents.select("doc_id", signatures(F.col("text"), words, bands, rows).alias("signed")).select("doc_id", "signed.*"))
    copies = signed.groupBy("words").agg(F.min("doc_id").alias("copy_of"))
    signed = cut_lineage(signed.join(copies, "words").select("doc_id", "copy_of", F.when(F.col("doc_id") == F.col("copy_of"), F.col("buckets")).alias("buckets")))

    members = _with_centres(signed.select(F.col("doc_id").alias("id"), F.explode("buckets").alias("bucket")))
    # Stored first, so that Spark knows their size, and texts need no shuffle while it is small.
    grouped = cut_lineage(members.select(F.col("id").alias("doc_id")).distinct())
    texts = documents.select("doc_id", "text").join(grouped, "doc_id")
    cells = cut_lineage(texts.select(F.col("doc_id").alias("id"), all_cells(F.col("text"), words).alias("cells")))

    # First each text with one centre, which unites most classes.
    best = members.groupBy("id").agg(F.max_by("centre", F.struct("weight", -F.col("centre"))).alias("centre"))
    links = _links(_pairs(best, "id", "centre"), cells, similarity)
    # Then, where a bucket is still in several classes, its texts with its centre ...
    open_members = _classified(members, links, "id", "centre").filter("id_class <> centre_class")
    links = cut_lineage(links.unionByName(_links(_pairs(open_members, "id", "centre"), cells, similarity)))
    # ... and at last the texts that are apart from the centre with the others of the bucket.
    placed = cut_lineage(_classified(members.filter("n > 2"), links, "id", "centre"))
    across = _alike_across(placed, cells, similarity)
    labels = component_labels(links.unionByName(_links(across, cells, similarity)))

    labels = labels.select(F.col("id").alias("copy_of"), "rep")
    return signed.join(labels, "copy_of", "left").select("doc_id", F.coalesce("rep", "copy_of").alias("class_id"), "copy_of")
