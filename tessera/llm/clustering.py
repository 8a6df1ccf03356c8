"""Exact integer k-means: PCA-rotated bounds rule centroids out, integer distances decide."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: Components are scaled by this before they are rounded down.
SCALE = 1024
#: Scaled components stay below this, so that squared distances fit a bigint.
LARGEST = 1 << 27
#: Leading rotated coordinates kept with each vector.
LEADING = 16

_HEAD = np.dtype(np.float32)


def _scaled(vectors: DataFrame, id_column: str, vector_column: str, size: int) -> DataFrame:
    """(id, cells): the usable vectors, scaled and rounded down, as packed 32-bit integers."""
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x * SCALE) < LARGEST))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False) * SCALE).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), _packed(cells.reshape(-1, size))], ["id", "cells"])
    return (vectors.select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector")).where(usable)
            .mapInArrow(pack, "id bigint, cells binary"))


def _packed(table: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    width = table.shape[1] * table.itemsize
    bounds = np.arange(len(table) + 1, dtype=np.int64) * width
    large = pa.Array.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(table))])
    return large.cast(pa.binary())


def _unpacked(column: pa.Array, kind: np.dtype, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _summed(rows: DataFrame, key: str, width: int) -> dict[int, list]:
    """Sum the array column ``sums`` of each key; for a bounded number of keys."""
    totals = rows.groupBy(key).agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    return {row[key]: row.sums for row in totals.collect()}


def principal_axes(scaled: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors and the axes of their spread, widest first, as columns."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            cells = _unpacked(batch.column("cells"), np.int32, size).astype(float)
            cells = np.column_stack([np.ones(len(cells)), cells])
            total += cells.T @ cells
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(total.tolist())], ["line", "sums"])
    lines = _summed(scaled.select("cells").mapInArrow(moments, "line int, sums array<double>"), "line", size + 1)
    total = np.array([lines[i] for i in range(size + 1)])
    mean = total[0, 1:] / total[0, 0]
    _, axes = np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))
    return mean, axes[:, ::-1]


def _rotated(cells: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading rotated coordinates, then the norm of the others."""
    turned = (cells - mean) @ axes
    return np.column_stack([turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)])


def nearest(cells: np.ndarray, heads: np.ndarray, centroids: np.ndarray, centroid_heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and the squared distance.

    The squared distance of two heads never exceeds that of the vectors. Only centroids
    whose bound doesn't exceed the least distance found so far are measured, in integers.
    """
    bounds = ((heads[:, None, :] - centroid_heads[None]) ** 2).sum(2)
    # Heads are rounded to single precision: take off more than that can add.
    bounds -= 1e-5 * ((heads ** 2).sum(1)[:, None] + (centroid_heads ** 2).sum(1)) + 1

    def measure(rows: np.ndarray, number: np.ndarray) -> np.ndarray:
        return ((cells[rows].astype(np.int64) - centroids[number]) ** 2).sum(1)

    best = bounds.argmin(1)
    distance = measure(np.arange(len(cells)), best)
    tried = best.copy()
    for number in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (tried != number))
        found = measure(rows, np.full(len(rows), number))
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        best[rows[better]], distance[rows[better]] = number, found[better]
    return best, distance


def cluster(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
            count: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster the vectors of ``size`` components around ``count`` centroids, exactly.

    Components are scaled by 1024 and rounded down; all else is integer arithmetic, so
    results don't depend on how rows are spread. The first centroids are the vectors with
    the least SHA-256 of ``seed:id``. Each round assigns every vector to its nearest
    centroid (the smaller number wins ties) and moves every centroid that has vectors to
    their mean, rounded down. A last assignment follows.

    Returns id_column, cluster, distance (squared), cluster_inertia, inertia (distances
    summed over the cluster, and over all) and centroid_sha256, one row per usable vector.
    Null vectors, those of another size and those with null, non-finite or huge (131,072
    and more) components are left out. Repeated rows count each time. With fewer vectors
    than ``count`` each starts a centroid; without any, the result is empty. Rows without
    an id start a centroid only if too few have one. Other columns are not read.

    The vectors are rotated to the axes of their spread once, and stored with leading
    coordinates and the norm of the rest. A round is one pass without a shuffle of
    vectors; only sums per centroid leave the tasks.
    """
    spark = vectors.sparkSession
    scaled = stored(_scaled(vectors, id_column, vector_column, size), "scaled-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = scaled.orderBy(order.asc_nulls_last(), "cells").limit(count).collect()
    result = f"{id_column} bigint, cluster int, distance bigint"
    if not first:
        return spark.createDataFrame([], f"{result}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = np.array([np.frombuffer(row.cells, np.int32) for row in first], np.int64)
    mean, axes = principal_axes(scaled, size)
    width = min(LEADING, size) + 1

    def add_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = _rotated(_unpacked(batch.column("cells"), np.int32, size), mean, axes)
            yield batch.append_column("head", _packed(heads.astype(_HEAD)))
    rotated = stored(scaled.mapInArrow(add_heads, "id bigint, cells binary, head binary"), "rotated-vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        centroid_heads = _rotated(centroids, mean, axes)
        for batch in batches:
            cells = _unpacked(batch.column("cells"), np.int32, size)
            heads = _unpacked(batch.column("head"), _HEAD, width).astype(float)
            yield batch, cells, *nearest(cells, heads, centroids, centroid_heads)

    def sums_around(centroids: np.ndarray):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for _, cells, best, _ in assigned(batches, centroids):
                np.add.at(total, best, np.column_stack([np.ones(len(cells), np.int64), cells]))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["cluster", "sums"])
        return add_up

    for _ in range(rounds):
        sums = _summed(rotated.select("cells", "head").mapInArrow(sums_around(centroids), "cluster int, sums array<bigint>"), "cluster", size + 1)
        moved = centroids.copy()
        for number, (members, *totals) in sums.items():
            if members:
                moved[number] = [total // members for total in totals]
        if (moved == centroids).all():
            break
        centroids = moved

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, best, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best, pa.int32()), pa.array(distance)], [id_column, "cluster", "distance"])
    labelled = stored(rotated.mapInArrow(label, result), "clusters")
    inertia = {row.cluster: row.total for row in labelled.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(number, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
             for number, total in inertia.items()]
    per_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return labelled.join(F.broadcast(per_cluster), "cluster").select(*labelled.columns, *per_cluster.columns[1:])
