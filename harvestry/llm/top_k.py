"""Exact top-k search by inner product.

Every component of the candidates is a sorted list, read from the end that favours a
query. At a few fixed depths, a candidate's score lies between bounds: what has been
read counts as it is, the rest at best like the last value read and at worst like
the list's other end. Candidates whose upper bound is below the k-th lower bound
are out. The lists are not read further: one matrix product scores all candidates
that are left for any query of the block.

Queries and candidates are dealt to a grid of blocks, and each query's best of all
blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.vectors import is_finite, matrix

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
DEPTHS = (0.1, 0.4)


def best_of_block(queries: np.ndarray, candidates: np.ndarray, allowed: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (query, candidate, score) that may be among each query's k best; ties with the k-th are kept.

    Only pairs marked in allowed, a table of queries by candidates, take part.
    """
    gain, loss = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(candidates, axis=0)
    k = min(k, len(candidates))
    alive = allowed.copy()
    for depth in DEPTHS:
        open_ = np.flatnonzero(alive.sum(axis=1) > k)
        read = int(depth * len(candidates))
        if not read or not len(open_):
            continue
        top, bottom = lists[-read], lists[read - 1]
        upper = gain[open_] @ np.maximum(candidates, top).T + loss[open_] @ np.minimum(candidates, bottom).T
        lower = (gain[open_] @ np.where(candidates >= top, candidates, lists[0]).T
                 + loss[open_] @ np.where(candidates <= bottom, candidates, lists[-1]).T)
        lower[~alive[open_]] = -np.inf
        alive[open_] &= upper >= np.partition(lower, -k, axis=1)[:, -k, None]
    useful = np.flatnonzero(alive.any(axis=0))
    k = min(k, len(useful))
    if not k:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    scores = np.where(alive[:, useful], queries @ candidates[useful].T, -np.inf)
    q, c = np.nonzero((scores >= np.partition(scores, -k, axis=1)[:, -k, None]) & (scores > -np.inf))
    return q, useful[c], scores[q, c]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k best candidates of each query by the inner product of floor(scale * component).

    vectors needs vec_id and embedding; other columns are ignored. Queries are the
    rows where is_query holds, candidates all rows with another vec_id. Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller vec_id. Vectors
    that are null or hold null or non-finite components, and rows without vec_id,
    take no part; vectors of different lengths do not meet. Of a repeated query id
    the least vector is used; repeated candidates count each. Scores are exact up to 2 ** 53.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.size("embedding").alias("length"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    asked, total = rows.agg(F.count_if("asks"), F.count("*")).first()
    q_blocks, c_blocks = -(-asked // QUERY_BLOCK) or 1, -(-total // CANDIDATE_BLOCK) or 1

    def deal(part: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Give each row its own block and a copy for each block of the other side."""
        return part.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    queries = rows.where("asks").groupBy("vec_id", "length").agg(F.min("vector").alias("vector"))
    keys = ["length", "q_block", "c_block"]
    left = deal(queries, "q_block", q_blocks, "c_block", c_blocks).select(*keys, "vec_id", "vector")
    right = deal(rows.drop("asks"), "c_block", c_blocks, "q_block", q_blocks).select(*keys, "vec_id", "vector")

    def search(asking: pa.Table, answering: pa.Table) -> pa.Table:
        ids = [t.column("vec_id").to_numpy() for t in (asking, answering)]
        found = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        if len(ids[0]) and len(ids[1]):
            # A query's own rows are left out first, since any number of them may crowd out its neighbours.
            found = best_of_block(matrix(asking.column("vector")), matrix(answering.column("vector")),
                                  ids[0][:, None] != ids[1], k)
        return pa.table({"query_id": ids[0][found[0]], "vec_id": ids[1][found[1]], "score": found[2].astype(np.int64)})

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
