"""Near-duplicate titles by MinHash signatures and banding, checked with exact Jaccard.

A title's shingles are its runs of three consecutive lower-cased words. Each shingle is
hashed once (xxhash64); ``rows * bands`` MinHash values come from universal hashing of
those hashes, all as JVM array expressions. Two titles become candidates when all
``rows`` values of some band agree, which happens with probability 1 - (1 - s^r)^b for
Jaccard similarity s: with r = 4 and b = 24 that is over 99.9% at s = 0.8 and about 1.4%
per pair at s = 0.3. Candidates are verified with the exact Jaccard index of their
shingle sets, so no reported pair is below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shingle hashes and MinHash values live modulo the prime 2^31 - 1.
MASK31 = (1 << 31) - 1


def shingles(title: F.Column, n: int = 3) -> F.Column:
    """Distinct runs of ``n`` consecutive words of the lower-cased, white-space-split title."""
    words = F.filter(F.split(F.lower(title), r"(?U)\s+"), lambda w: w != "")
    starts = F.sequence(F.lit(0), F.size(words) - n)
    grams = F.transform(starts, lambda i: F.array_join(F.slice(words, i + 1, n), " "))
    return F.array_distinct(F.when(F.size(words) >= n, grams))


def _coefficients(k: int, seed: int) -> list[tuple[int, int]]:
    import random

    rng = random.Random(seed)
    return [(rng.randrange(1, MASK31), rng.randrange(0, MASK31)) for _ in range(k)]


def minhash_signature(hashes: F.Column, k: int, seed: int = 17) -> F.Column:
    """``k`` MinHash values of an array of non-negative 31-bit shingle hashes.

    Each value is min over the set of (a * h + b) mod (2^31 - 1), computed in 64-bit
    integers without overflow because a, h, b are below 2^31.
    """
    def universal(a: int, b: int):
        return lambda h: F.pmod(F.lit(a) * h + F.lit(b), F.lit(MASK31))

    values = [F.array_min(F.transform(hashes, universal(a, b))) for a, b in _coefficients(k, seed)]
    return F.array(*values)


def near_duplicate_titles(
    publications: DataFrame, threshold: float = 0.6, rows: int = 4, bands: int = 24
) -> DataFrame:
    """(doi1, doi2, similarity) for publication pairs with Jaccard similarity >= ``threshold``."""
    docs = publications.select("doi", shingles(F.col("title")).alias("sh")).filter(F.size("sh") > 0)
    docs = docs.withColumn(
        "h", F.transform("sh", lambda s: F.xxhash64(s).bitwiseAND(F.lit(MASK31)))
    ).withColumn("sig", minhash_signature(F.col("h"), rows * bands))
    keyed = docs.select(
        "doi",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("band", "bucket"),
    )
    left = keyed.select(F.col("doi").alias("doi1"), "band", "bucket")
    right = keyed.select(F.col("doi").alias("doi2"), "band", "bucket")
    candidates = (
        left.join(right, ["band", "bucket"])
        .filter(F.col("doi1") < F.col("doi2"))
        .select("doi1", "doi2")
        .distinct()
    )
    sets = docs.select("doi", "sh")
    scored = (
        candidates.join(sets.select(F.col("doi").alias("doi1"), F.col("sh").alias("s1")), "doi1")
        .join(sets.select(F.col("doi").alias("doi2"), F.col("sh").alias("s2")), "doi2")
        .select(
            "doi1",
            "doi2",
            (
                F.size(F.array_intersect("s1", "s2")).cast("double")
                / F.size(F.array_union("s1", "s2")).cast("double")
            ).alias("similarity"),
        )
    )
    return scored.filter(F.col("similarity") >= F.lit(threshold))
