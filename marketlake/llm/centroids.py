"""Clusters of vectors around centroids, most of them found from compressed vectors.

Every dimension is cut into a few cells, and a vector is described by its cells, a
few bits each. A table says how near and how far each cell is from each centroid, so
that summing a vector's entries gives an interval for its distance to every
centroid. If one interval lies below all others, the nearest centroid is known.
Only where intervals overlap is the full vector compared, with the centroids in
question. All arithmetic is in whole numbers, so results do not depend on the order
or the number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored

#: Cells in each dimension; the cells of two dimensions fill a byte.
CELLS = 16
#: Vectors from which cell borders are taken. The borders change the speed, never the result.
SAMPLE = 8192
#: Vectors in one packed row.
PACK = 2048
#: Larger components count as this one, so that squared distances fit into 64 bits.
LARGEST = 2**26


def whole_vectors(rows: DataFrame, size: int, scale: int, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(id long, v array<int>) with floor(scale * x) of each component x, for vectors of `size` finite components.

    Rows without id are left out. Results beyond 2**26 in either direction count as 2**26.
    """
    v = F.col(column).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & (F.size("v") == size) & finite)
    limit = F.lit(float(LARGEST))
    return found.select("id", F.transform("v", lambda x: F.floor(F.greatest(-limit, F.least(limit, scale * x))).cast("int")).alias("v"))


class Intervals:
    """For each pair of dimensions and each byte of cells, the least and the largest squared distance to every centroid."""

    def __init__(self, borders: np.ndarray, centroids: np.ndarray):
        self.borders, self.centroids = borders, centroids

    @cached_property
    def tables(self) -> np.ndarray:
        """Built in each task, so that only borders and centroids travel."""
        # borders[d, i] and borders[d, i + 1] - 1 are the ends of cell i
        low, high = self.borders[:, :-1, None], np.maximum(self.borders[:, 1:, None] - 1, self.borders[:, :-1, None])
        at = self.centroids.T[:, None, :]
        near = np.maximum(np.maximum(low - at, at - high), 0) ** 2
        far = np.maximum(abs(at - low), abs(at - high)) ** 2
        both = np.concatenate([near, far], axis=2)
        return (both[0::2, :, None] + both[1::2, None, :]).reshape(len(both) // 2, CELLS * CELLS, -1)

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector, the first one on ties."""
        sums = np.zeros((len(cells), 2 * len(self.centroids)), np.int64)
        for table, column in zip(self.tables, cells.T):
            sums += table[column]
        near, far = np.split(sums, 2, axis=1)
        possible = near <= far.min(axis=1, keepdims=True)
        found = possible.argmax(axis=1)
        row, centroid = np.nonzero(possible & (possible.sum(axis=1) > 1)[:, None])
        if len(row):
            distance = squares(vectors[row], self.centroids[centroid])
            order = np.lexsort((centroid, distance, row))
            first = order[np.diff(row[order], prepend=-1) > 0]
            found[row[first]] = centroid[first]
        return found


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of a to the same row of b."""
    return ((a.astype(np.int64) - b) ** 2).sum(axis=1)


def _borders(vectors: DataFrame) -> np.ndarray:
    """Cell borders that split a sample evenly, with the outer ones around all vectors."""
    sample = np.array([r.v for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    inner = np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0, method="lower").T.astype(np.int64)
    ends = vectors.select(F.posexplode("v").alias("d", "x")).groupBy("d").agg(F.min("x"), F.max("x")).collect()  # one row per dimension
    low, high = np.array([x[1:] for x in sorted(ends)]).T
    return np.concatenate([low[:, None], np.maximum(inner, low[:, None]), high[:, None] + 1], axis=1)


def _packed(vectors: DataFrame, borders: np.ndarray) -> DataFrame:
    """The vectors in packs, with their cells: two dimensions in a byte."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, PACK):
                part = batch.slice(low, PACK)
                v = np.asarray(part["v"].flatten()).astype("<i4").reshape(part.num_rows, -1)
                cell = np.stack([np.searchsorted(b[1:-1], x, side="right") for b, x in zip(borders, v.T)], axis=1)
                cells = (cell[:, 0::2] * CELLS + cell[:, 1::2]).astype(np.uint8)
                yield pa.record_batch([pa.array([np.asarray(part["id"]).astype("<i8").tobytes()]), pa.array([cells.tobytes()]), pa.array([v.tobytes()])], names=["ids", "cells", "v"])

    return vectors.select("id", "v").mapInArrow(pack, "ids binary, cells binary, v binary")


def _each(batches: Iterable[pa.RecordBatch], intervals: Intervals) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, nearest centroids) of every pack."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], "<i8")
            v = np.frombuffer(row["v"], "<i4").reshape(len(ids), -1)
            yield ids, v, intervals.nearest(np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1), v)


def _moved(packs: DataFrame, intervals: Intervals) -> np.ndarray:
    """The centroids after one round: each becomes the mean of its vectors, rounded down; one without vectors stays."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(intervals.centroids), intervals.centroids.shape[1] + 1), np.int64)
        for _, v, nearest in _each(batches, intervals):
            order = np.argsort(nearest, kind="stable")
            own, first, n = np.unique(nearest[order], return_index=True, return_counts=True)
            total[own, :-1] += np.add.reduceat(v[order].astype(np.int64), first, axis=0)
            total[own, -1] += n
        cluster, place = np.divmod(np.arange(total.size), total.shape[1])
        yield pa.record_batch([pa.array(cluster), pa.array(place), pa.array(total.ravel())], names=["cluster", "place", "total"])

    centroids = intervals.centroids.copy()
    found = packs.mapInArrow(sums, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    totals = {(cluster, place): int(total) for cluster, place, total in found.collect()}  # one for each component of each centroid
    for i, j in np.ndindex(centroids.shape):
        if totals.get((i, centroids.shape[1])):
            centroids[i, j] = totals[i, j] // totals[i, centroids.shape[1]]
    return centroids


def clusters(vectors: DataFrame, count: int, rounds: int, seed: int) -> DataFrame:
    """One row per vector: id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    vectors has id and v, whole numbers up to 2**26 in either direction, all of one even size. The first centroids are the
    `count` vectors with the smallest SHA-256 of "<seed>:<id>"; fewer vectors give fewer clusters, none give no rows. A
    vector belongs to the nearest centroid, the one with the smaller number on ties. Repeated rows count each. The sums of
    distances are those of one cluster and of all; the digest is that of the final centroid's components, joined by commas.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors)
    first = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), "v").limit(count).collect()
    if not first:
        return spark.createDataFrame([], "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r.v for r in first], np.int64)
    borders = _borders(vectors)
    packs = stored(_packed(vectors, borders))
    for _ in range(rounds):
        centroids = _moved(packs, Intervals(borders, centroids))
    intervals = Intervals(borders, centroids)

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, v, nearest in _each(batches, intervals):
            yield pa.record_batch([pa.array(ids), pa.array(nearest.astype(np.int32)), pa.array(squares(v, centroids[nearest]))], names=["id", "cluster", "distance"])

    found = stored(packs.mapInArrow(assigned, "id long, cluster int, distance long"))
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    whole = min(sum(inertia.values()), 2**63 - 1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = [(i, min(total, 2**63 - 1), whole, digests[i]) for i, total in inertia.items()]
    return found.join(F.broadcast(spark.createDataFrame(sums, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
