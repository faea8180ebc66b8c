"""Nearest neighbours by low-dimensional stable projections.

Gaussian projections keep Euclidean distances in law: the squared distance of
two projected points over their true squared distance follows a chi-square
distribution.  Each block of vectors is projected to a few dimensions and
indexed by a kd-tree.  A query visits the tree's leaves by projected distance
and verifies what it meets on the original vectors, until the test says that
a closer vector further out has become unlikely.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions of the projection (even, so that the chi-square law has a closed form).
PROJECTED = 8
LEAF = 128


def chi_square_cdf(x: np.ndarray, degrees: int) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.minimum(x / 2, 700)
    terms = [half**i / math.factorial(i) for i in range(degrees // 2)]
    return 1 - np.exp(-half) * sum(terms)


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest side."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        own = points[rows]
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        order = np.argpartition(own[:, np.ptp(own, 0).argmax()], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


class ProjectedIndex:
    """Distinct vectors of a block, each with the smallest ids that carry it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, seed: int = 17):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order] + 0.0)  # -0.0 equals 0.0
        whole = vectors.view(f"V{vectors.strides[0]}").ravel()
        _, first, which = np.unique(whole, return_index=True, return_inverse=True)
        by_vector = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[by_vector], np.arange(len(first) + 1))
        # One more than k, as a query does not find itself; more copies cannot be among the k nearest.
        self.ids = [ids[by_vector[a : min(b, a + k + 1)]] for a, b in zip(starts, starts[1:])]
        self.vectors, self.k = vectors[first], k
        self.projection = np.random.default_rng(seed).normal(size=(vectors.shape[1], PROJECTED))
        self.points = self.vectors @ self.projection
        self.leaves = kd_leaves(self.points)
        self.low = np.array([self.points[rows].min(0) for rows in self.leaves])
        self.high = np.array([self.points[rows].max(0) for rows in self.leaves])

    def search(self, query_id: int, query: np.ndarray, certainty: float) -> list[tuple[float, int]]:
        """The k nearest (distance, id) found, ties to smaller ids."""
        point = query @ self.projection
        apart = np.maximum(0, np.maximum(self.low - point, point - self.high))
        reach = (apart**2).sum(1)
        best: list[tuple[float, int]] = []
        for leaf in np.argsort(reach, kind="stable"):
            if len(best) == self.k and reach[leaf] > 0:
                worst = best[-1][0]
                if worst == 0 or chi_square_cdf(reach[leaf] / worst**2, PROJECTED) >= certainty:
                    break
            rows = self.leaves[leaf]
            distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
            within = distance <= (best[-1][0] if len(best) == self.k else np.inf)
            if within.any():
                new = [(float(d), int(i)) for d, row in zip(distance[within], rows[within]) for i in self.ids[row] if i != query_id]
                best = sorted(best + new)[: self.k]
        return best


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, certainty: float = 0.9, block_rows: int = 200_000, query_rows: int = 50_000
) -> DataFrame:
    """The ``k`` nearest vectors found for each row where ``is_query`` (over vec_id) holds, among all other rows.

    Returns query_id, rank (from 1), vec_id and score (Euclidean distance in
    double precision), ties to the smaller vec_id.  The rows are dealt into
    blocks, each with an index of its own, and each block meets the queries in
    sets of bounded size.  ``certainty`` is the chi-square level at which a
    search stops: higher finds more and takes longer.

    Vectors that are null, all zeros, of another length than most, or hold
    null or non-finite components take no part, nor do rows without vec_id.
    Copies of a vector are found by their smallest ids.  A row that repeats a
    vec_id with another vector is a candidate of its own.
    """
    spark = vectors.sparkSession
    value = F.col("embedding")
    usable = F.exists(value, lambda x: x != 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    rows = vectors.select(F.col("vec_id").cast("long"), value.cast("array<double>").alias("embedding")).where("vec_id is not null").where(usable)
    lengths = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths["d"])
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(lengths["count"] / block_rows))
    query_sets = math.ceil(max(1, rows.where(is_query).count()) / query_rows)

    data = rows.select(
        "*", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_sets - 1))).alias("query_set"),
    )
    queries = rows.where(is_query).dropDuplicates(["vec_id"]).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.hash("vec_id"), F.lit(query_sets)).alias("query_set"),
    )

    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(data) and len(queries):
            index = ProjectedIndex(data["vec_id"].to_numpy(np.int64), np.stack(data["embedding"]), k)
            for query_id, vector in zip(queries["vec_id"], queries["embedding"]):
                found += [(query_id, i, d) for d, i in index.search(query_id, np.asarray(vector), certainty)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["block", "query_set"]
    met = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
