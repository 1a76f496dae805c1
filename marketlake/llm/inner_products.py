"""Exact top-k search by inner product over integer vectors.

Vectors are searched in rounds of descending length, and by descending length within
a round. All are rotated by the singular vectors of the whole collection, so that the
first coordinates carry most of an inner product. What the other coordinates can still
add is bounded by the product of the remaining lengths (Cauchy-Schwarz). A candidate
whose partial sum plus this bound stays below the query's k-th best score is dropped;
survivors are scored exactly, in whole numbers. Each round starts with the k-th best
scores of the rounds before it, and without the queries that no shorter vector can improve.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.vectors import matrix, unpacked

#: Rounds end at these parts of the collection, longest vectors first.
ROUNDS = (1 / 256, 1 / 16)
#: Vectors and queries in one packed row, and vectors compared before bounds are renewed.
VECTORS, QUERIES, STEP = 4096, 1024, 512
#: Sums below this are exact in double precision, in any order.
EXACT = 2.0**53
def _packed(rows: DataFrame, size: int, groups: int) -> DataFrame:
    """Rows (id, v, floor) as packs of up to `size`, in their order, dealt to the groups in turn."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in batches:
            for low in range(0, batch.num_rows, size):
                part = batch.slice(low, size)
                ids, v = np.asarray(part["id"]).astype("<i8"), matrix(part["v"], part.num_rows)
                group = (int(ids[0]) + count) % groups
                count += 1
                floor = part["floor"].to_numpy(zero_copy_only=False).astype("<f8")
                yield pa.record_batch([pa.array([group], pa.int32()), *(pa.array([x.tobytes()]) for x in (ids, v, floor))], names=["group", "ids", "v", "floor"])

    return rows.select("id", "v", "floor").mapInArrow(pack, "group int, ids binary, v binary, floor binary")


def rotation(rows: DataFrame) -> np.ndarray:
    """The right singular vectors of all rows as columns, largest singular value first; from sums of products over all rows."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            v = matrix(batch["v"], batch.num_rows)
            total = total + v.T @ v
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["i", "x"])

    sums = rows.select("v").mapInArrow(products, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()  # dimension squared
    gram = np.zeros(len(sums))
    for row in sums:
        gram[row.i] = row.x
    side = round(len(sums) ** 0.5)
    return np.linalg.eigh(gram.reshape(side, side))[1][:, ::-1]


class Search:
    """Best scores of packed queries, improved block by block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.queries, self.turn, self.k = ids, queries, turn, k
        self.head = max(1, len(turn) // 4)
        rotated = queries @ turn
        self.first, self.rest = rotated[:, :self.head], np.linalg.norm(rotated[:, self.head:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.floor = floor.copy()
        self.found = np.zeros((0, 3), np.int64)  # query position, vector id, score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        for low in range(0, len(order), STEP):
            part = order[low:low + STEP]
            # rounding errors of the bounds are far below one thousandth of a score's possible size times 1e-9
            slack = 1 + 1e-9 * self.length * lengths[part[0]]
            open_ = np.flatnonzero(self.length * lengths[part[0]] + slack >= self.floor)
            if not len(open_):
                break
            rotated = vectors[part] @ self.turn
            bound = self.first[open_] @ rotated[:, :self.head].T + np.outer(self.rest[open_], np.linalg.norm(rotated[:, self.head:], axis=1))
            possible = (bound + slack[open_, None] >= self.floor[open_, None]) & (self.ids[open_, None] != ids[part])
            q = np.flatnonzero(possible.any(axis=1))
            v = np.flatnonzero(possible.any(axis=0))
            self._score(open_[q], ids[part[v]], vectors[part[v]], possible[np.ix_(q, v)])

    def _score(self, q: np.ndarray, ids: np.ndarray, vectors: np.ndarray, possible: np.ndarray) -> None:
        """Scores the possible pairs of these queries and vectors, in one matrix product where that is exact."""
        if not possible.size:
            return
        if self.length[q].max() * np.linalg.norm(vectors, axis=1).max() < EXACT:
            scores = self.queries[q] @ vectors.T
            i, j = np.nonzero(possible & (scores >= self.floor[q, None]))
            self._keep(q[i], ids[j], scores[i, j].astype(np.int64))
        else:
            i, j = np.nonzero(possible)
            for low in range(0, len(i), 65536):
                a, b = i[low:low + 65536], j[low:low + 65536]
                self._keep(q[a], ids[b], (self.queries[q[a]].astype(np.int64) * vectors[b].astype(np.int64)).sum(axis=1))

    def _keep(self, q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keeps the k best of each query, ties to the smaller id, and raises the floors."""
        good = scores >= self.floor[q]
        found = np.concatenate([self.found, np.stack([q[good], ids[good], scores[good]], axis=1)])
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        firsts = np.searchsorted(found[:, 0], np.arange(len(self.ids)))
        rank = np.arange(len(found)) - firsts[found[:, 0]]
        self.found = found[rank < self.k]
        last = found[rank == self.k - 1]
        self.floor[last[:, 0]] = np.maximum(self.floor[last[:, 0]], last[:, 2])


def _length() -> Column:
    return F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))


def _one_per_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max("v").alias("v")).withColumn("length", _length())


def _searched(queries: DataFrame, vectors: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    """(query_id, vec_id, score) with at least the k best vectors of each query (id, v, floor) that reach its floor."""
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packs = _packed(queries, QUERIES, groups).selectExpr("ids AS q_ids", "v AS q", "floor", f"explode(sequence(0, {groups - 1})) AS group")
    blocks = _packed(vectors.repartitionByRange(F.desc("length")).withColumn("floor", F.lit(None).cast("double")), VECTORS, groups).drop("floor")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found = None, None

        def result() -> pa.RecordBatch:
            q, ids, scores = found.found.T
            return pa.record_batch([pa.array(found.ids[q]), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                q_ids, q, floor, ids, v = (batch[c][i].as_py() for c in ("q_ids", "q", "floor", "ids", "v"))
                if q_ids != last:  # the next blocks of the same queries go on with their floors
                    if found:
                        yield result()
                    last, own = q_ids, np.frombuffer(q_ids, "<i8")
                    found = Search(own, unpacked(q, len(own)), shared.value, k, np.frombuffer(floor, "<f8"))
                ids = np.frombuffer(ids, "<i8")
                found.add(ids, unpacked(v, len(ids)))
        if found:
            yield result()

    # packs hold every query once per group, which size estimates do not see: merged, they never pass through the driver
    return packs.join(blocks.hint("merge"), "group").select("q_ids", "q", "floor", "ids", "v").mapInArrow(search, "query_id long, vec_id long, score long")


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors with the highest inner product, ties to the smaller id.

    Both inputs have id and v (whole numbers as doubles, one common dimension). A query is not compared with the vector
    of its own id. With fewer than k other vectors, all are returned; an empty side gives no rows. Of several rows with
    one id, that with the greatest vector counts, compared component by component.
    """
    spark = vectors.sparkSession
    queries, vectors = _one_per_id(queries), stored(_one_per_id(vectors))
    shared = spark.sparkContext.broadcast(rotation(vectors))
    ends = vectors.approxQuantile("length", [1 - part for part in ROUNDS], 0.0005)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = spark.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    above = float("inf")
    for end in [*sorted(set(ends), reverse=True), 0.0]:
        # lengths are at most `above`; rounding is far below one part in 10^9
        floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
        open_ = queries.join(floors, "id", "left").fillna(float("-inf"), ["floor"])
        open_ = open_.where((F.col("floor") == float("-inf")) | (F.col("length") * above * (1 + 1e-9) + 1 >= F.col("floor")))
        found = _searched(open_, vectors.where((F.col("length") >= end) & (F.col("length") < above)), shared, k)
        best = stored(best.drop("rank").union(found).withColumn("rank", rank).where(F.col("rank") <= k))
        above = end
    return best.select("query_id", "rank", "vec_id", "score")
