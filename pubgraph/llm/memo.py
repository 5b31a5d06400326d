"""What keeps models and the memory of Python tasks small: bounded memos, small batches, samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Memo(dict):
    """``memo[key]`` is ``compute(key)``, remembered; ``trim`` empties it once it is large."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def small_batches(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same rows, few at a time, so that Python objects exist for few whole texts at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def drawn(table: DataFrame, share: Column | float) -> Column:
    """Whether a row is in a sample of ``share`` of the table, by a hash of its doc_id and text.

    Copies of one text are drawn apart from each other, unless the table has no doc_id.
    """
    return F.pmod(F.xxhash64(*[name for name in ("doc_id", "text") if name in table.columns]), F.lit(1_000_000)) < share * F.lit(1_000_000)
