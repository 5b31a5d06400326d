"""Text quality by a sparse ensemble of rules.

Shallow trees, grown on statistics of labelled texts, propose rules: every path from a root
is a conjunction of thresholds. A logistic regression with an L1 penalty weighs the rules
and sets most weights to zero. The rules that remain become one Spark column expression.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubgraph.llm.memo import drawn, small_batches
from pubgraph.session import cut_lineage

BYTE_CLASSES = {
    "upper_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "end_mark_share": b".!?",
    "comma_share": b",;:",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": b"\n",
}
STATISTICS = [*BYTE_CLASSES, "log_words", "word_bytes", "distinct_words", "repeated_neighbours", "distinct_lines", "most_common_symbol"]
_IN_CLASS = np.array([[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)], float)
_SYMBOLS = np.array([33 <= byte < 127 and not chr(byte).isalnum() and chr(byte) not in ".,'\"-" for byte in range(256)])


def _statistics_of(data: bytes) -> list[float]:
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines, size = data.split(), data.split(b"\n"), max(1, len(data))
    n = max(1, len(words))
    return [
        *(counts @ _IN_CLASS / size).tolist(),
        float(np.log1p(len(words))),
        len(data) / n,
        len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        float(counts[_SYMBOLS].max() / n),
    ]


def statistics(text: Column) -> Column:
    """The STATISTICS of each whole text, in that order; a null text counts as empty."""

    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            yield pa.array([_statistics_of(text or b"") for text in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    computed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(computed, "array<double>")(text)


@dataclass(frozen=True, order=True)
class Condition:
    statistic: int
    above: bool
    threshold: float

    def holds(self, values: Column) -> Column:
        value = F.get(values, F.lit(self.statistic))
        return value > self.threshold if self.above else value <= self.threshold


Rule = frozenset[Condition]


def rules_of(tree: str) -> set[Rule]:
    """The path to every node of a tree, from the text by which Spark describes it."""
    rules, path = set(), []
    for indent, statistic, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", tree, re.MULTILINE):
        path = [(depth, condition) for depth, condition in path if depth < len(indent)]
        path.append((len(indent), Condition(int(statistic), sign == ">", float(threshold))))
        rules.add(frozenset(condition for _, condition in path))
    return rules


def _holds(rule: Rule, values: Column) -> Column:
    return reduce(operator.and_, [condition.holds(values) for condition in sorted(rule)])


@dataclass(frozen=True)
class QualityModel:
    intercept: float
    weights: dict[Rule, float]

    def score(self, values: Column) -> Column:
        """The chance, from 0 to 1, that a text with these statistics is good."""
        terms = [F.when(_holds(rule, values), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """The rules in words, the strongest first."""
        return [
            f"{weight:+.3f} if " + " and ".join(f"{STATISTICS[c.statistic]} {'>' if c.above else '<='} {c.threshold:g}" for c in sorted(rule))
            for rule, weight in sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        ]


def train(
    labelled: DataFrame, most_texts: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> QualityModel:
    """Learn from the columns ``text`` and ``good`` (0 or 1); rows without a label are left out.

    About ``most_texts`` rows take part, drawn by a hash of their doc_id, if there is one, and text.
    """
    labelled = labelled.withColumn("good", F.col("good").cast("double")).dropna(subset=["good"])
    share = min(1.0, most_texts / max(1, labelled.select("good").count()))
    rows = cut_lineage(labelled.filter(drawn(labelled, share)).select("good", statistics(F.col("text")).alias("values")))
    good, n = rows.agg(F.sum("good"), F.count("good")).first()
    if not good or good == n:  # nothing to tell apart
        return QualityModel(float(np.log(((good or 0) + 0.5) / (n - (good or 0) + 0.5))), {})
    forest = RandomForestClassifier(labelCol="good", featuresCol="values", numTrees=trees, maxDepth=depth, seed=seed)
    grown = forest.fit(rows.select("good", array_to_vector("values").alias("values")))
    rules = sorted(set().union(*(rules_of(tree.toDebugString) for tree in grown.trees)), key=sorted)
    if not rules:
        return QualityModel(float(np.log(good / (n - good))), {})
    held = F.array(*[_holds(rule, F.col("values")).cast("double") for rule in rules])
    lasso = LogisticRegression(labelCol="good", featuresCol="rules", elasticNetParam=1.0, regParam=penalty)
    fitted = lasso.fit(rows.select("good", array_to_vector(held).alias("rules")))
    return QualityModel(float(fitted.intercept), {rule: float(weight) for rule, weight in zip(rules, fitted.coefficients.toArray()) if weight})
