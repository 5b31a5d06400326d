"""Nearest vectors by cosine.

Vectors and queries are dealt to blocks, and every block of vectors meets every block of
queries in a task of its own, which compares all their pairs. So no neighbour is missed,
also where vectors are nearly orthogonal and hashing could not tell near ones from others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


QUERIES_AT_ONCE = 64
ROUNDING = 1e-9  # more than the cosines of a matrix product can be off


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(vectors) and len(queries):
        ids, rows = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]).astype(float)
        rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
        asked = np.stack(queries["embedding"]).astype(float)
        asked /= np.sqrt(np.einsum("ij,ij->i", asked, asked))[:, None]
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            for query_id, query, cosines in zip(queries["query_id"].iloc[some], asked[some], asked[some] @ rows.T):
                cosines[ids == query_id] = -np.inf
                least = np.partition(cosines, -k)[-k] if k < len(ids) else -np.inf
                near = np.flatnonzero((cosines >= least - ROUNDING) & (ids != query_id))
                # Summed row by row, equal vectors get equal scores.
                scores = np.einsum("ij,j->i", rows[near], query)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    vectors_per_block: int = 16_384,
    queries_per_block: int = 1_024,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors of each query.

    Both tables have vec_id and embedding; a query never finds its own vec_id. Of equally
    near vectors the smaller vec_id comes first. Vectors that are null, empty or zero, or
    that hold a component that is null or not finite, take no part, and vectors of another
    length than the query's are not candidates.
    """

    def usable(table: DataFrame, id_name: str, block: str, per_block: int) -> tuple[DataFrame, int]:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        some = F.exists("embedding", lambda x: x != 0)
        rows = table.select(F.col("vec_id").alias(id_name), "embedding").filter(finite & some)
        blocks = max(1, -(-table.count() // per_block))
        return rows.withColumn("dimensions", F.size("embedding")).withColumn(block, F.pmod(F.xxhash64(id_name), F.lit(blocks))), blocks

    rows, row_blocks = usable(vectors, "vec_id", "row_block", vectors_per_block)
    asked, query_blocks = usable(queries, "query_id", "query_block", queries_per_block)
    rows = rows.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    asked = asked.withColumn("row_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))))
    task = ["dimensions", "row_block", "query_block"]
    found = (
        rows.groupBy(*task)
        .cogroup(asked.groupBy(*task))
        .applyInPandas(lambda block, questions: _search(block, questions, k), "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
