"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier for each place of the
codewords predicts from the byte 3-grams of a text on which side its language stands. The
text gets the language whose codeword costs least against all these margins, where a place
weighs as much as its classifier proved right for that language. A few wrong classifiers
are thereby outvoted, and a text between two codewords shows as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubgraph.llm.memo import drawn, small_batches
from pubgraph.session import cut_lineage

UNDETERMINED = "und"
GRAM_BUCKETS = 8_192
CHARS_AT_ONCE = 1_000_000  # long texts are counted in slices, so memory stays bounded


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed byte 3-grams occurs in the lower-cased text."""
    counts = np.zeros(GRAM_BUCKETS, np.int64)
    for start in range(0, len(text), CHARS_AT_ONCE):
        data = np.frombuffer(f" {text[max(0, start - 2) : start + CHARS_AT_ONCE].lower()} ".encode(), np.uint8).astype(np.uint32)
        mixed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2_654_435_761)
        counts += np.bincount((mixed >> 19).astype(np.int64), minlength=GRAM_BUCKETS)
    return counts


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 for each of n languages.

    Up to six languages get every way to split them in two. More get the Walsh functions
    that tell their numbers apart, so any two codewords differ in half of the places.
    """
    if n < 2:
        return np.zeros((n, 0))
    if n <= 6:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest], float).T
    size = 1 << n.bit_length()
    return np.array([[1 - 2 * ((i & j).bit_count() & 1) for j in range(1, size)] for i in range(1, n + 1)], float)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x places
    weights: np.ndarray  # 3-gram buckets x places: evidence for +1
    trust: np.ndarray  # languages x places: how often the place is predicted right
    sharpness: float = 5.0

    def margins(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.weights / max(1, counts.sum())

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """The language of the nearest codeword, and its share of the belief."""
        cost = (self.trust * np.logaddexp(0, -self.sharpness * self.codes * margins)).sum(axis=1)
        belief = np.exp(cost.min() - cost)
        return self.languages[int(cost.argmin())], float(belief.max() / belief.sum())


def _sum_counts(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n): 3-gram counts of each language; one vector a task and language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            for lang, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "text"))):
                totals[lang] = totals.get(lang, 0) + gram_counts(text)
        for lang, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(buckets), pa.string()), pa.array(buckets), pa.array(counts[buckets])], ["lang", "bucket", "n"])

    return labelled.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(documents: DataFrame, texts_per_language: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``, rows with a null in either left out.

    All texts of a language take part, or about ``texts_per_language``, drawn by a hash of
    doc_id and text, if it has more; so a rare language is learned beside any number of others. The
    model holds a few numbers for each language and 3-gram bucket; only these and the sizes
    of the languages reach the driver.
    """
    labelled = documents.select("text", "lang", *[name for name in documents.columns if name == "doc_id"]).dropna(subset=["text", "lang"])
    large = labelled.groupBy("lang").count().filter(F.col("count") > texts_per_language).collect()
    if large:
        shares = F.create_map(*[F.lit(x) for row in large for x in (row["lang"], texts_per_language / row["count"])])
        share = F.coalesce(F.try_element_at(shares, F.col("lang")), F.lit(1.0))
        labelled = labelled.filter(drawn(labelled, share))
    labelled = cut_lineage(labelled.select("text", "lang"))
    rows = _sum_counts(labelled).collect()
    languages = sorted({row["lang"] for row in rows})
    counts = np.zeros((len(languages), GRAM_BUCKETS))
    for row in rows:
        counts[languages.index(row["lang"]), row["bucket"]] = row["n"]
    shares = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if not codes.size:
        return LanguageModel(languages, codes, np.zeros((GRAM_BUCKETS, 0)), codes)
    plus, minus = (np.stack([shares[code == side].mean(axis=0) for code in codes.T], axis=1) for side in (1, -1))
    model = LanguageModel(languages, codes, np.log(plus) - np.log(minus), np.ones_like(codes))
    return LanguageModel(languages, codes, model.weights, _trust(labelled, model))


def _trust(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """The share of each language's texts for which each classifier takes the right side."""
    places = model.codes.shape[1]

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            langs = batch.column("lang").to_pylist()
            hits = [(model.margins(gram_counts(text)) * model.codes[model.languages.index(lang)] > 0).astype(float) for lang, text in zip(langs, batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array([hit.tolist() for hit in hits], pa.list_(pa.float64()))], ["lang", "hits"])

    hits = labelled.mapInArrow(right, "lang string, hits array<double>")
    shares = hits.groupBy("lang").agg(*[F.avg(F.get("hits", F.lit(place))).alias(f"place{place}") for place in range(places)]).collect()
    trust = {row["lang"]: [row[f"place{place}"] for place in range(places)] for row in shares}
    return np.array([trust[lang] for lang in model.languages]).reshape(model.codes.shape)


def identify(text: Column, model: LanguageModel) -> Column:
    """(lang, score) of each whole text; ``und`` with score 0 if it is null or has no letter.

    A score of one half or less says that no language stands out.
    """

    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            found = [
                model.decode(model.margins(gram_counts(text))) if text and model.languages and any(map(str.isalpha, text)) else (UNDETERMINED, 0.0)
                for text in texts.to_pylist()
            ]
            yield pa.StructArray.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in ((0, pa.string()), (1, pa.float64()))], ["lang", "score"])

    predicted.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predicted, "struct<lang: string, score: double>")(text)
