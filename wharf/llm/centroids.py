"""Centroid clustering of embeddings with exact integer distances.

Lloyd's method: every round assigns each vector to its nearest centroid and moves the centroids
to the means of their vectors. The centroids stand in a vantage-point tree, which is rebuilt
for every round and broadcast; its size depends on the number of clusters alone. A vector
walks the tree from the most promising branch to the least and stops once no branch can hold a
centroid as near as the best one found. Branches that could hold one exactly as near are still
visited, so that ties always go to the centroid with the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.vectors import grid_vectors, matrix, summed
from wharf.llm.words import table
from wharf.names import col
from wharf.session import stored

#: Centroids that a leaf of the tree holds at most.
LEAF = 3

#: Entries of the table of open branches, one for each pair of vector and branch.
OPEN_ENTRIES = 1 << 20

#: Components stay below this, so that a squared distance fits 64 bits.
LARGEST = 1 << 26


class CentroidTree:
    """A vantage-point tree over the rows of ``centroids``, an integer matrix."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        #: Per branch, the centroids measured there and ``(branch, nearest, farthest)`` for each
        #: branch below it, with distances from the first of those centroids.
        self.branches: list[tuple[list[int], list[tuple[int, float, float]]]] = []
        self._grow(list(range(len(centroids))))

    def _grow(self, members: list[int]) -> int:
        place = len(self.branches)
        if len(members) <= LEAF:
            self.branches.append((members, []))
            return place
        below: list[tuple[int, float, float]] = []
        self.branches.append((members[:1], below))
        far = np.sqrt(self._squared(self.centroids[members[1:]], members[0]))
        order = np.argsort(far, kind="stable")
        for half in np.array_split(order, 2):
            below.append((self._grow([members[1 + i] for i in half]), far[half[0]], far[half[-1]]))
        return place

    def _squared(self, vectors: np.ndarray, centroid: int) -> np.ndarray:
        apart = vectors - self.centroids[centroid]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every vector's nearest centroid and the squared distance to it."""
        step = max(OPEN_ENTRIES // len(self.branches), 1)
        found = [self._nearest(vectors[low:low + step]) for low in range(0, max(len(vectors), 1), step)]
        return tuple(np.concatenate(part) for part in zip(*found))

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(vectors)
        number, least = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        # How near a centroid of each open branch may be; every vector has its own row.
        open_at = np.full((n, len(self.branches)), np.inf)
        open_at[:, 0] = 0
        searching = np.arange(n)
        while len(searching):
            bounds = open_at[searching]
            branch = bounds.argmin(1)
            # The margin covers rounding; equal distances stay in.
            useful = bounds[np.arange(len(searching)), branch] <= np.sqrt(least[searching]) * (1 + 1e-9) + 1e-9
            searching, branch = searching[useful], branch[useful]
            open_at[searching, branch] = np.inf
            for place in np.unique(branch).tolist():
                rows = searching[branch == place]
                centroids, below = self.branches[place]
                for centroid in centroids:
                    squared = self._squared(vectors[rows], centroid)
                    best = least[rows]
                    nearer = (squared < best) | ((squared == best) & (centroid < number[rows]))
                    least[rows[nearer]], number[rows[nearer]] = squared[nearer], centroid
                if below:
                    away = np.sqrt(squared)
                    for child, low, high in below:
                        open_at[rows, child] = np.maximum(np.maximum(low - away, away - high), 0)
            searching = searching[np.isfinite(open_at[searching]).any(1)]
        return number, least


def first_centroids(vectors: DataFrame, clusters: int, seed: int, key: str = "vec_id") -> np.ndarray:
    """The vectors whose keys have the smallest hashes, in the order of these."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), col(key).cast("string")), 256)
    chosen = vectors.select(rank.alias("rank"), "x").where("rank IS NOT NULL").orderBy("rank", "x").limit(clusters)
    return np.array([row["x"] for row in chosen.collect()], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every centroid's vectors, each component rounded down; centroids without a
    vector stay where they are."""
    shared = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids))

    def sums(x: np.ndarray) -> np.ndarray:
        number, _ = shared.value.nearest(_checked(x))
        total = np.zeros((len(centroids), 1 + x.shape[1]), np.int64)
        for cluster in np.unique(number):
            own = x[number == cluster]
            total[cluster] = len(own), *own.sum(0)
        return total.reshape(-1)

    total = summed(vectors, sums).reshape(len(centroids), -1)
    shared.unpersist()
    return np.array([[s // row[0] for s in row[1:]] if row[0] else old.tolist()
                     for row, old in zip(total, centroids)], np.int64)


def assigned(vectors: DataFrame, centroids: np.ndarray, key: str = "vec_id") -> DataFrame:
    """``(key, cluster, distance)``: every vector's nearest centroid and the squared distance."""
    shared = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids))
    columns = [key, "cluster", "distance"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, squared = shared.value.nearest(_checked(matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(number.astype(np.int32)), pa.array(squared)], columns)

    schema = vectors.select(col(key)).schema.add("cluster", "integer").add("distance", "long")
    return vectors.select(col(key), "x").mapInArrow(assign, schema)


def cluster(vectors: DataFrame, clusters: int, rounds: int, seed: int, key: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``key``, ``x``) in ``rounds`` rounds: what ``assigned`` returns, and
    the final centroids.

    There are fewer clusters where there are fewer vectors; an empty table has none. Copies of a
    vector can start several equal centroids, of which the first gets all vectors. Vectors without
    a key take part but start no centroid. Once a round moves nothing, the others are left out.
    """
    centroids = first_centroids(vectors, clusters, seed, key)
    if not len(centroids):
        return vectors.select(col(key), F.lit(None).cast("int").alias("cluster"),
                              F.lit(None).cast("bigint").alias("distance")).limit(0), centroids
    for _ in range(rounds):
        moved = moved_centroids(vectors, centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    return assigned(vectors, centroids, key), centroids


def with_inertia(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add to every row of ``found`` the distances summed over its cluster and over all, and the
    hash of its centroid."""
    found = stored(found, "clusters")
    sums = {row["cluster"]: int(row["n"]) for row in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    per_cluster = [(number, sums.get(number, 0), sum(sums.values()),
                    hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
                   for number, centroid in enumerate(centroids.tolist())]
    return found.join(F.broadcast(found.sparkSession.createDataFrame(
        per_cluster, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")), "cluster").select(
        *[c for c in found.columns], "cluster_inertia", "inertia", "centroid_sha256")


def _checked(x: np.ndarray) -> np.ndarray:
    if np.abs(x).max() >= LARGEST:
        raise ValueError(f"components from {LARGEST} on have no exact 64-bit distance; use a smaller scale")
    return x


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of the landed embeddings: each vector's cluster, its distance there and how
    tight the clusters are."""
    vectors = stored(grid_vectors(table(spark, base_dir, "embeddings"), 1024, size=64), "vectors")
    return with_inertia(*cluster(vectors, clusters=8, rounds=10, seed=3))
