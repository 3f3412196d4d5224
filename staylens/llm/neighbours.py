"""Find nearest vectors with a few stable random projections and a kd-tree.

Every vector is projected onto a few normal random directions. The projected
squared distance of two vectors, divided by their true one, follows a
chi-square distribution. A kd-tree over the projections serves a query's
projected neighbours in ascending order; each is compared in full. The search
stops once a vector closer than the tenth best so far would, with the stated
probability, already have turned up.

Vectors lie in blocks of bounded size with one tree each, and queries meet
every block in chunks; each block sends its nearest, and the nearest of all
blocks remain. Null vectors, zero vectors and those with null or non-finite
components take no part; vectors of another length are never compared. Equal
distances are ordered by vec_id. Extra columns are ignored.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIRECTIONS = 8  # even: the chi-square distribution then has a closed form
LEAF = 32


def chi_square_quantile(p: float, degrees: int = DIRECTIONS) -> float:
    """Value that a chi-square variable with an even number of degrees stays below with probability p."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


class ProjectionTree:
    """Leaves of a kd-tree over projected vectors, each with its bounding box."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.directions = np.random.default_rng(11).standard_normal((vectors.shape[1], DIRECTIONS))
        points = vectors @ self.directions
        waiting, self.leaves = [np.arange(len(vectors))], []
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            axis = np.ptp(points[rows], axis=0).argmax()
            middle = len(rows) // 2
            by_axis = rows[np.argpartition(points[rows, axis], middle)]
            waiting += [by_axis[:middle], by_axis[middle:]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def search(self, query: np.ndarray, keys: np.ndarray, own: int, k: int, limit: float, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Keys and distances of the k nearest found, without the query's own key."""
        point = query @ self.directions
        gap = np.maximum(self.low - point, 0) + np.maximum(point - self.high, 0)
        far = (gap**2).sum(axis=1)
        order = np.argsort(far, kind="stable")
        best, distance = np.empty(0, np.int64), np.empty(0)
        for at in range(0, len(order), step):
            if len(best) == k and far[order[at]] > limit * distance[-1] ** 2:
                break
            rows = np.concatenate([self.leaves[i] for i in order[at : at + step]])
            rows = rows[keys[rows] != own]
            found = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            best, distance = np.r_[best, keys[rows]], np.r_[distance, found]
            first = np.lexsort((best, distance))[:k]
            best, distance = best[first], distance[first]
        return best, distance


def usable(vector: str) -> Column:
    """The vector has components, all finite, and one that isn't zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, certainty: float = 0.98,
                    block_rows: int = 10_000, chunk_rows: int = 5_000) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the k nearest of every query row.

    ``vectors`` has vec_id and embedding. ``certainty`` is the probability with
    which a nearer vector would have been met before a search stops.
    ``block_rows`` and ``chunk_rows`` bound what one task holds.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).filter(usable("embedding"))
    queries = vectors.filter(is_query)
    blocks, chunks = max(1, -(-vectors.count() // block_rows)), max(1, -(-queries.count() // chunk_rows))
    limit = chi_square_quantile(certainty)

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count: int) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))

    size = F.size("embedding").alias("size")
    stored = vectors.select("*", size, dealt(blocks).alias("block"), F.explode(every(chunks)).alias("chunk"))
    asked = queries.select("*", size, dealt(chunks).alias("chunk"), F.explode(every(blocks)).alias("block"))

    def run(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(stored):
            tree, keys = ProjectionTree(np.stack(stored["embedding"])), stored["vec_id"].to_numpy()
            for own, query in zip(asked["vec_id"].tolist(), asked["embedding"]):
                found, distance = tree.search(np.asarray(query), keys, own, k, limit)
                out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": distance}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    by = ["size", "block", "chunk"]
    found = asked.groupBy(by).cogroup(stored.groupBy(by)).applyInPandas(run, "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
