"""Clusters of vectors around their nearest centroids, in whole numbers.

Each component x counts as floor(256 * x), so sums, centroids and distances are exact
and reruns agree to the last digit. The first centroids are the vectors with the
smallest seeded hash of their id. Every round assigns all vectors and moves each
centroid to the floor of its vectors' mean; a centroid without vectors stays.

The nearest centroid is found by the threshold algorithm. The centroids are sorted
once for every dimension. From a vector's own value, each list is walked outward, so
centroids come up in the order of their distance in that dimension. A centroid that
comes up for the first time is measured in full. One that hasn't come up in any list is
at least as far away, in every dimension, as the last step in that list. The walk stops
when these steps add up to more than the best full distance, strictly, so ties are
found; the smaller number wins them.

Tasks add up their own vectors, and Spark adds the sums of the tasks, so the driver reads
one number for each centroid and dimension. Vectors of another length, and those with a
null or non-finite component, are left out. Repeated vectors and ids count as often as
they occur. Components must be below 2**19, or distances would not fit into 64 bits; a
larger one raises an error. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicscope.session import stored

STEPS_PER_UNIT = 256
LARGEST = 2 ** 19
VECTORS_AT_ONCE = 1024
_FAR = 2 ** 29  # beyond every component


class CentroidLists:
    """The centroids (one per row), sorted in each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        edge = np.full((1, centroids.shape[1]), _FAR)
        order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.concatenate([-edge, np.take_along_axis(centroids, order, 0), edge])
        self.numbers = np.concatenate([edge * 0, order, edge * 0])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, and the squared distance."""
        number, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        for lo in range(0, len(vectors), VECTORS_AT_ONCE):
            part = slice(lo, lo + VECTORS_AT_ONCE)
            number[part], distance[part] = self._walk(vectors[part])
        return number, distance

    def _walk(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dims = np.arange(x.shape[1])
        above = np.stack([np.searchsorted(self.values[:, d], x[:, d]) for d in dims], axis=1)
        below = above - 1
        unknown = np.iinfo(np.int64).max
        known = np.full((len(x), len(self.centroids)), unknown)
        walking = np.arange(len(x))
        while len(walking):
            own, up, down = x[walking], above[walking], below[walking]
            gap_up, gap_down = self.values[up, dims] - own, own - self.values[down, dims]
            goes_down = gap_down <= gap_up
            met = np.zeros((len(walking), len(self.centroids)), bool)
            met[np.arange(len(walking))[:, None], self.numbers[np.where(goes_down, down, up), dims]] = True
            row, centroid = np.nonzero(met & (known[walking] == unknown))
            apart = own[row] - self.centroids[centroid]
            known[walking[row], centroid] = np.einsum("ij,ij->i", apart, apart)
            above[walking], below[walking] = up + ~goes_down, down - goes_down
            frontier = (np.minimum(gap_up, gap_down) ** 2).sum(axis=1)
            now = known[walking]
            walking = walking[(frontier <= now.min(axis=1)) & (now == unknown).any(axis=1)]
        return known.argmin(axis=1), known.min(axis=1)


def whole_numbers(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors count, and their components as whole numbers."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
    values = vectors.filter(usable).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    values = values[finite]
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST}")
    kept = usable.to_numpy(zero_copy_only=False).copy()
    kept[kept] = finite
    return kept, np.floor(values * STEPS_PER_UNIT).astype(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _matrix(lists: pa.Array, dims: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    k, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        count, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), dims)
            number, _ = lists.nearest(x)
            count += np.bincount(number, minlength=k)
            np.add.at(total, number, x)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), _lists(total[used])], names=["cluster", "n", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, total array<long>")
    sums = sums.select("cluster", "n", F.posexplode("total").alias("dim", "total")).groupBy("cluster", "dim").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    after = centroids.copy()
    for r in sums.collect():  # one row for each centroid and dimension
        after[r["cluster"], r["dim"]] = int(r["total"]) // r["n"]
    return after


def cluster_vectors(table: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2,
                    id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``cluster``, ``distance`` (squared, in steps of
    1/256), the distances' sums over its cluster and over all vectors
    (``cluster_inertia``, ``inertia``), and the cluster's final ``centroid``.
    """
    spark = table.sparkSession
    rows = table.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector}`").alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = whole_numbers(batch.column(1), dims)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(kept)), _lists(values)], names=["id", "vector"])

    vectors = stored(rows.mapInArrow(convert, f"id {id_type}, vector array<long>"), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(draw, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch in batches:
            number, distance = lists.nearest(_matrix(batch.column(1), dims))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "assigned")
    inertia = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    about = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), c.tolist()) for number, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(  # one row for each centroid
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
