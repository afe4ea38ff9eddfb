"""Exact top-k inner products by Fagin's threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score long"
_STEP = 64


class SortedLists:
    """A block of integer vectors with, for each dimension, its rows in order of the value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, ties to the smaller id.

        All lists are read from their better end, a few entries at a time.  Each row met is
        scored in full.  No row still unseen can score above the sum of the products at the
        current depth, so the search stops once that bound is below the k-th score."""
        used = np.flatnonzero(query)
        order, values = self.order[:, used], self.values[:, used]
        down, weight = query[used] > 0, query[used]
        seen = np.zeros(len(self.ids), bool)
        allowed = self.ids != query_id
        best_rows, best_scores, depth, step = np.empty(0, np.int64), np.empty(0), 0, _STEP
        while depth < len(self.ids):
            stop = min(depth + step, len(self.ids))
            met = np.zeros(len(self.ids), bool)
            met[order[len(order) - stop:len(order) - depth, down].ravel()] = True
            met[order[depth:stop, ~down].ravel()] = True
            if not len(used):
                met[:] = True
            rows = np.flatnonzero(met & ~seen & allowed)
            seen |= met
            best_rows = np.concatenate([best_rows, rows])
            best_scores = np.concatenate([best_scores, self.vectors[rows] @ query])
            keep = np.lexsort((best_rows, -best_scores))[:k]
            best_rows, best_scores = best_rows[keep], best_scores[keep]
            bound = weight @ np.where(down, values[len(values) - stop], values[stop - 1])
            if seen.all() or len(keep) == k and bound < best_scores[-1]:
                break
            depth, step = stop, 2 * step
        return self.ids[best_rows], best_scores


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector`` of ``floor(scale * x)``; rows whose id or vector is null
    are left out, and those whose vector holds a null, infinite or not-a-number component."""
    as_double = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        "vec_id", F.transform(as_double, lambda x: F.floor(x * scale).cast("double")).alias("vector")
    )


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10, rows_per_block: int = 8192) -> DataFrame:
    """Each query's ``k`` highest inner products over all ``vectors`` but the one with its id.

    Vectors and queries (``vec_id``, ``vector``) are dealt into blocks by a hash of the id; each
    block of vectors meets each block of queries once, in one task, whose memory both block sizes
    bound.  The blocks' answers, ``k`` for a query each, are then ranked.  Only vectors of equal
    length are compared.  Ties go to the smaller id; fewer than ``k`` others give them all.  Scores
    are exact while they stay below 2^53.  Returns ``query_id``, ``rank``, ``vec_id``, ``score``."""
    blocks = _block_count(vectors, rows_per_block)
    query_blocks = _block_count(queries, rows_per_block // 8)
    dealt = lambda df, n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.select("vec_id", "vector", F.lit(True).alias("asks"), dealt(queries, query_blocks).alias("query_block"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = vectors.select("vec_id", "vector", F.lit(False).alias("asks"),
                           F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
                           dealt(vectors, blocks).alias("block"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in rows.groupby(rows["vector"].str.len()):
            asks = same["asks"].to_numpy(bool)
            if asks.all() or not asks.any():
                continue
            ids, matrix = same["vec_id"].to_numpy(np.int64), np.stack(same["vector"].to_numpy())
            lists = SortedLists(ids[~asks], matrix[~asks])
            for query_id, query in zip(ids[asks], matrix[asks], strict=True):
                near, scores = lists.search(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = left.unionByName(right).groupBy("block", "query_block").applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _block_count(rows: DataFrame, rows_per_block: int) -> int:
    return max(1, -(-rows.count() // rows_per_block))
