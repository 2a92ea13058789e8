"""Exact search for the vectors with the largest inner product.

Candidates are dealt to shards of bounded size, each searched through a
KD-tree: median splits on the widest side, a tight bounding box per node, and
nodes visited best first by the largest product their box allows.  A query
starts in its own shard; the score of its k-th result there is passed on and
lets the other shards skip every box that cannot beat it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.llm.tables import stored

LEAF = 128
#: Candidates in a tree, and queries that search it in one task.
SHARD_ROWS, QUERY_ROWS = 16384, 512

FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """Boxes and leaves over the rows of ``points``."""

    def __init__(self, points: np.ndarray) -> None:
        self.lows, self.highs, self.below, self.rows = [], [], [], []
        self._add(points, np.arange(len(points)))
        self.lows, self.highs = np.array(self.lows), np.array(self.highs)

    def _add(self, points: np.ndarray, rows: np.ndarray) -> int:
        node, own = len(self.below), points[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        self.lows.append(low)
        self.highs.append(high)
        self.below.append(())
        self.rows.append(rows)
        side = int(np.argmax(high - low))
        if len(rows) > LEAF and high[side] > low[side]:
            order, middle = np.argpartition(own[:, side], len(rows) // 2), len(rows) // 2
            self.rows[node] = None
            self.below[node] = (self._add(points, rows[order[:middle]]), self._add(points, rows[order[middle:]]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the largest product that its box allows."""
        return np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T


def best_first(tree: KDTree, points: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int,
               bounds: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, id)`` of at least ``least``, ties to smaller ids."""
    scores, found = np.empty(0, points.dtype), np.empty(0, np.int64)
    heap = [(-bounds[0], 0)]
    while heap and -heap[0][0] >= least:
        _, node = heapq.heappop(heap)
        rows = tree.rows[node]
        if rows is None:
            for child in tree.below[node]:
                if bounds[child] >= least:
                    heapq.heappush(heap, (-bounds[child], child))
            continue
        products = points[rows] @ query
        good = (products >= least) & (ids[rows] != own)
        if good.any():
            scores, found = np.append(scores, products[good]), np.append(found, ids[rows[good]])
            best = np.lexsort((found, -scores))[:k]
            scores, found = scores[best], found[best]
            if len(best) == k:
                least = scores[-1]
    return [(int(s), int(i)) for s, i in zip(scores, found, strict=True)]


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(queries):
            points, wanted = np.stack(candidates["vector"]), np.stack(queries["vector"])
            # Products of floats are exact as long as their sums stay below 2**53, and much faster.
            if points.shape[1] * float(np.abs(points).max()) * float(np.abs(wanted).max()) < 2**53:
                points, wanted = points.astype(np.float64), wanted.astype(np.float64)
            tree, ids = KDTree(points), candidates["vec_id"].to_numpy()
            for query, own, least, bounds in zip(wanted, queries["vec_id"], queries["least"], tree.bounds(wanted), strict=True):
                least = -math.inf if math.isnan(least) else least
                out += [(own, i, s) for s, i in best_first(tree, points, ids, query, own, bounds, k, least)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(np.int64)

    return search


def scaled(vector: Column, scale: int) -> Column:
    """Components as whole numbers; null for vectors that are null, empty or hold a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best partners of each query.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers).  Rows where
    either is null take no part.  Rows that repeat an id count once, with the
    smallest of their vectors.  Only vectors of equal length are compared, and
    products must fit 64 bits.  A query with fewer partners gets them all.
    """
    clean = stored(vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id")
                   .agg(F.min("vector").alias("vector")), "vectors")
    n, n_queries = clean.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = max(1, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(n_queries / QUERY_ROWS))
    clean = clean.withColumns({"length": F.size("vector"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards))})
    queries = clean.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(blocks)), F.lit(blocks)))
    candidates = clean.withColumn("block", _each(blocks))
    together = ["length", "shard", "block"]

    def searched(wanted: DataFrame) -> DataFrame:
        # Both sides come from the same table; new column identities tell them apart.
        wanted = wanted.select(*[F.col(c).alias(c) for c in wanted.columns])
        return (candidates.groupBy(*together).cogroup(wanted.groupBy(*together)).applyInPandas(_searcher(k), FOUND))

    found = searched(queries.withColumn("least", F.lit(None).cast("double")))
    if shards > 1:
        found = stored(found, "own-shard")
        kth = (found.groupBy(F.col("query_id").alias("vec_id"))
               .agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least")))
        others = (queries.join(kth, "vec_id", "left").withColumn("own", F.col("shard"))
                  .withColumn("shard", _each(shards))
                  .where("shard != own").drop("own"))
        found = found.union(searched(others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
