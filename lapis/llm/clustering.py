"""Centroid clustering (k-means) of whole-number vectors with Orchard's search.

Every centroid has a list of the others, sorted by distance to it.  To find the centroid
nearest to a vector, walk the list of a current one: a closer centroid becomes the current
one and its list is walked instead, centroids seen before are skipped, and the walk stops at
the first centroid strictly further than twice the current distance, since by the triangle
inequality none beyond can be nearer.  Ties go to the centroid with the smaller number.

Distances and means are exact integers, so results do not depend on how the vectors are
partitioned.  Each round sends the centroids to the tasks and gets back one sum per centroid
and component; the vectors themselves never move.

Rows whose id or vector is null take no part; rows that repeat an id or a vector count one
by one.  With fewer vectors than centroids, every vector starts one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.llm.common import stored

# Components up to this size keep squared distances of up to 2^16 components within 64 bits.
LARGEST = 1 << 22


class Orchard:
    """Nearest-centroid search over a matrix of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def _distance(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        gap = vectors - self.centroids[numbers]
        return np.einsum("ij,ij->i", gap, gap)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, and the squared distance to it."""
        current = np.zeros(len(vectors), np.int64)
        best = self._distance(vectors, current)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        walking = np.arange(len(vectors))
        while len(walking):
            at = place[walking]
            # Squares: further than twice the distance is further than four times its square.
            walking = walking[self.apart[current[walking], at] <= 4 * best[walking]]
            other = self.lists[current[walking], place[walking]]
            place[walking] += 1
            fresh = ~visited[walking, other]
            tried, other = walking[fresh], other[fresh]
            visited[tried, other] = True
            away = self._distance(vectors[tried], other)
            closer = (away < best[tried]) | ((away == best[tried]) & (other < current[tried]))
            moved = tried[closer]
            current[moved], best[moved], place[moved] = other[closer], away[closer], 0
            walking = walking[place[walking] < len(self.centroids)]
        return current, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    values = column.flatten().to_numpy().reshape(-1, width)
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST} of zero")
    return values


def _assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Rows (id, cluster, distance)."""
    search = Orchard(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = search.nearest(_matrix(batch.column(1), centroids.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], names=["id", "cluster", "distance"])

    return vectors.select("id", "vector").mapInArrow(run, "id long, cluster long, distance long")


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the floored mean of their vectors; those without any stay."""
    search = Orchard(centroids)
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            values = _matrix(batch.column(1), width)
            cluster = search.nearest(values)[0]
            np.add.at(sums, cluster, values)
            sizes += np.bincount(cluster, minlength=count)
        place = np.arange(count * width)
        columns = [place, sums.ravel(), np.repeat(sizes, width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "total", "size"])

    parts = vectors.select("id", "vector").mapInArrow(run, "place long, total long, size long")
    wide = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    moved = centroids.copy().ravel()
    # One row per centroid and component.
    for row in parts.groupBy("place").agg(wide("total"), wide("size")).collect():
        if row["size"]:
            moved[row["place"]] = int(row["total"]) // int(row["size"])
    return moved.reshape(centroids.shape)


def cluster(vectors: DataFrame, count: int, first: Column, rounds: int = 5) -> DataFrame:
    """Rows (id, cluster, distance, cluster_inertia, inertia, centroid) for rows (id, vector).

    All vectors have the same number of whole components.  The ``count`` vectors that come
    first in the order of ``first`` start as centroids 0, 1, ...; each round assigns every
    vector to its nearest centroid and then moves the centroids.  ``distance`` is squared;
    ``cluster_inertia`` and ``inertia`` sum it over the cluster and over all vectors;
    ``centroid`` is the final one.
    """
    session = vectors.sparkSession
    rows = stored(vectors.where("id is not null and vector is not null").select(F.col("id").cast("long"), "vector"), "cluster-vectors")
    seeds = rows.orderBy(first, "id", "vector").limit(count).collect()
    if not seeds:
        return session.createDataFrame([], "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([s["vector"] for s in seeds], np.int64)
    for _ in range(rounds):
        centroids = _means(rows, centroids)
    assigned = stored(_assign(rows, centroids), "cluster-members")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(s["cluster_inertia"] for s in sums)
    # One row per centroid.
    told = session.createDataFrame(
        [(s["cluster"], s["cluster_inertia"], centroids[s["cluster"]].tolist()) for s in sums], "cluster long, cluster_inertia long, centroid array<long>"
    )
    return assigned.join(F.broadcast(told), "cluster").select(
        "id", F.col("cluster").cast("int"), "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid"
    )
