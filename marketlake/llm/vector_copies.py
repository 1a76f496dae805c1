"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut in halves, and each half gets its own codebook of centroids. The
pairs of centroids form a grid of cells; every vector is filed under its cell. A
vector looks for neighbours in cells by ascending sum of its two distances to the
cell's centroids. How far it must go for the target recall is measured in advance,
on vectors turned away from sampled ones by exactly the largest angle that still
counts as a copy. Of two vectors in different cells, the one in the lower cell looks.

Vectors travel as 16-bit codes with the length of what these leave out. That bounds
the error of a cosine, so that the codes decide nearly all pairs; the few too close to
the threshold are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.storage import stored
from marketlake.llm.vectors import matrix

#: Vectors on which codebooks are fitted and the search depth is measured.
SAMPLE = 8192
#: Vectors that a task files at once. Those of one cell share a row.
FILED = 1 << 14
#: Vectors whose distances to all cells are computed at once.
STEP = 1024
PACKED = "cell int, {0}ids binary, {0}codes binary, {0}scales binary, {0}n binary, {0}own binary"


def _unit(v: np.ndarray) -> np.ndarray:
    """Vectors of length 1. The largest component is brought to 1 first, so that neither tiny nor huge ones lose their direction."""
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def coded(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """16-bit codes of unit vectors, and for each vector the size of a code's unit and the length of what the codes leave out."""
    unit = np.abs(v).max(axis=1) / 32767
    codes = np.rint(v / unit[:, None]).astype("<i2")
    return codes, np.stack([unit, np.linalg.norm(v - codes * unit[:, None], axis=1) + 1e-12], axis=1)


def _squares(v: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(0, (v * v).sum(axis=1)[:, None] - 2 * v @ centroids.T + (centroids * centroids).sum(axis=1))


def codebook(v: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centroids by k-means from evenly spaced rows."""
    centroids = v[np.linspace(0, len(v) - 1, min(size, len(v))).astype(int)].copy()
    for _ in range(rounds):
        near = _squares(v, centroids).argmin(axis=1)
        for i in range(len(centroids)):
            if (own := near == i).any():
                centroids[i] = v[own].mean(axis=0)
    return centroids


class Grid:
    """The product of two codebooks, and how much farther than its own cell a vector must look."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float):
        self.half = max(1, sample.shape[1] // 2)
        self.books = codebook(sample[:, :self.half], size), codebook(sample[:, self.half:], size)
        random = np.random.default_rng(0)
        away = random.standard_normal(sample.shape)
        away -= (away * sample).sum(axis=1, keepdims=True) * sample
        turned = cosine * sample + np.sqrt(1 - cosine**2) * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
        cost, cells = self.costs(sample), self.cells(turned)
        extra = cost[np.arange(len(sample)), cells] - cost.min(axis=1)
        self.reach = float(np.quantile(extra, recall)) + 1e-9

    def costs(self, v: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to each cell, in the order of cell numbers."""
        first, second = _squares(v[:, :self.half], self.books[0]), _squares(v[:, self.half:], self.books[1])
        return (first[:, :, None] + second[:, None, :]).reshape(len(v), -1)

    def cells(self, v: np.ndarray) -> np.ndarray:
        return _squares(v[:, :self.half], self.books[0]).argmin(axis=1) * len(self.books[1]) + _squares(v[:, self.half:], self.books[1]).argmin(axis=1)

    def visits(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) of all cells within reach. Both lists of distances are sorted, so each row of the grid is left at the first cell too far."""
        first, second = _squares(v[:, :self.half], self.books[0]), _squares(v[:, self.half:], self.books[1])
        limit = first.min(axis=1) + second.min(axis=1) + self.reach
        order = np.argsort(second, axis=1)
        ascending = np.take_along_axis(second, order, axis=1)
        rows, cells = [], []
        for i in range(first.shape[1]):
            for j in range(second.shape[1]):
                open_ = np.flatnonzero(first[:, i] + ascending[:, j] <= limit)
                if not len(open_):
                    break
                rows.append(open_)
                cells.append(i * second.shape[1] + order[open_, j])
        return np.concatenate(rows), np.concatenate(cells)


def _tree(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """As few of the pairs as connect the same ids."""
    nodes, ends = np.unique(np.concatenate([q, v]), return_inverse=True)
    a, b = ends[:len(q)], ends[len(q):]
    label = np.arange(len(nodes))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return np.stack([nodes, nodes[label]], axis=1)[label != np.arange(len(nodes))]
        label = least


def _filed(distinct: DataFrame, grid: Broadcast, visits: bool) -> DataFrame:
    """The vectors (node, v, n) in packs by cell: by their own one, or by all they must visit from there on."""
    prefix = "q_" if visits else ""
    names = ["cell", *(prefix + c for c in ("ids", "codes", "scales", "n", "own"))]

    def packs(ids: list, vectors: list, n: list) -> pa.RecordBatch:
        ids, v, n = np.concatenate(ids), np.concatenate(vectors), np.concatenate(n)
        own = grid.value.cells(v).astype(np.int32)
        row, cell = np.arange(len(v)), own
        if visits:
            found = [(r + low, c) for low in range(0, len(v), STEP) for r, c in [grid.value.visits(v[low:low + STEP])]]
            row, cell = (np.concatenate(x) for x in zip(*found))
            onwards = cell > own[row]
            row, cell = np.concatenate([np.arange(len(v)), row[onwards]]), np.concatenate([own, cell[onwards]])
        codes, scales = coded(v)
        order = np.argsort(cell, kind="stable")
        groups = np.split(row[order], np.flatnonzero(np.diff(cell[order])) + 1)
        columns = [[x[g].tobytes() for g in groups] for x in (ids, codes, scales, n, own)]
        return pa.record_batch([pa.array(np.unique(cell).astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)], names=names)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, n = [], [], []
        for batch in batches:
            if batch.num_rows:
                ids.append(np.asarray(batch["node"])), vectors.append(_unit(matrix(batch["v"], batch.num_rows))), n.append(np.asarray(batch["n"]))
            if sum(map(len, ids)) >= FILED:
                yield packs(ids, vectors, n)
                ids, vectors, n = [], [], []
        if ids:
            yield packs(ids, vectors, n)

    return distinct.select("node", "v", "n").mapInArrow(rows, PACKED.format(prefix))


def _compared(cosine: float):
    """Links between packs of one cell: counts per vector, as few pairs as connect them, and pairs that codes cannot decide."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q, v = ({c: np.frombuffer(row[p + c], kind) for c, kind in (("ids", "<i8"), ("codes", "<i2"), ("scales", "<f8"), ("n", "<i8"), ("own", "<i4"))} for p in ("q_", ""))
                (a, qs), (b, vs) = ((x["codes"].reshape(len(x["ids"]), -1).astype(np.float64), x["scales"].reshape(-1, 2)) for x in (q, v))
                product = (a * qs[:, :1]) @ (b * vs[:, :1]).T
                error = 1.001 * (qs[:, 1:] + vs[:, 1])
                other = q["ids"][:, None] != v["ids"]
                near, doubtful = (product - error >= cosine) & other, (np.abs(product - cosine) < error) & other
                # in its own cell a vector meets each other one twice, once from either side
                away = q["own"] != row["cell"]
                i, j = np.nonzero(near)
                tree = _tree(q["ids"][i], v["ids"][j])
                ids = [q["ids"], v["ids"], tree[:, 0]]
                links = [near @ v["n"], near[away].T @ q["n"][away], np.zeros(len(tree), np.int64)]
                i, j = np.nonzero(doubtful & (away[:, None] | (q["ids"][:, None] < v["ids"])))
                ids, links = np.concatenate([*ids, q["ids"][i]]), np.concatenate([*links, np.full(len(i), -1)])
                others = np.concatenate([np.full(len(q["ids"]) + len(v["ids"]), -1), tree[:, 1], v["ids"][j]])
                some = (links != 0) | (others >= 0)
                yield pa.record_batch([pa.array(x[some]) for x in (ids, links, others)], names=["node", "links", "other"])

    return compare


def _cosine(a: str, b: str) -> Column:
    """The cosine of two arrays of doubles; each is brought to a largest component of 1 first."""
    def scaled(v: str) -> Column:
        return F.transform(v, lambda x: x / F.array_max(F.transform(v, F.abs)))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    return dot(scaled(a), scaled(b)) / F.sqrt(dot(scaled(a), scaled(a)) * dot(scaled(b), scaled(b)))


def _classes(distinct: DataFrame, cosine: float, recall: float) -> DataFrame:
    """(v, n_links, component_id) of different vectors of one length (node, v, first, n); first is the smallest id, n the number of rows."""
    spark = distinct.sparkSession
    total = distinct.count()
    sample = [r.v for r in distinct.orderBy(F.xxhash64("v")).limit(SAMPLE).select("v").collect()]
    # as many cells as the square root of the number of vectors, until codebooks would outgrow the sample
    grid = spark.sparkContext.broadcast(Grid(_unit(np.array(sample)), int(min(256, max(4, total ** 0.25))), cosine, recall))
    met = _filed(distinct, grid, True).join(_filed(distinct, grid, False), "cell")
    found = stored(met.mapInArrow(_compared(cosine), "node long, links long, other long"))
    doubtful = found.where("links = -1").select("node", "other")
    ends = [distinct.select(F.col("node").alias(x), F.col("v").alias(f"v_{x}"), F.col("n").alias(f"n_{x}")) for x in ("node", "other")]
    checked = stored(doubtful.join(ends[0], "node").join(ends[1], "other").where(_cosine("v_node", "v_other") >= cosine).select("node", "other", "n_node", "n_other"))
    links = found.where("links > 0").select("node", "links").union(checked.select("node", "n_other")).union(checked.select("other", "n_node"))
    links = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.where("links = 0").select("node", "other").union(checked.select("node", "other"))).withColumnRenamed("node", "member")
    classes = distinct.join(links, "node", "left").join(groups, F.col("node") == F.col("member"), "left").withColumn("component", F.coalesce("component", "node"))
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return classes.join(firsts, "component").select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")


def near_copies(rows: DataFrame, key: str = "vec_id", column: str = "embedding", cosine: float = 0.95, recall: float = 0.99) -> DataFrame:
    """One row per row of `rows`: its id, n_links, component_id and kept (it is the smallest id of its component).

    n_links counts the other rows whose vector has at least this cosine and that the search met; component_id is the
    smallest id reachable by links. Equal vectors are compared once, as one vector with a count. Rows without id, and vectors
    that are null, empty, zero or hold null, infinite or NaN components have no links. Vectors of different lengths have
    none with each other: each length is searched for itself. A repeated row counts as another vector.
    """
    v, spark = F.col("v"), rows.sparkSession
    comparable = F.col(key).isNotNull() & v.isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    given = rows.select(F.col(key).cast("long").alias(key), F.col(column).cast("array<double>").alias("v")).withColumn("v", F.when(comparable, v))
    distinct = given.where("v IS NOT NULL").groupBy("v").agg(F.min(key).alias("first"), F.count("*").alias("n"))
    distinct = stored(distinct.withColumns({"node": F.monotonically_increasing_id(), "length": F.size("v")}))
    classes = spark.createDataFrame([], "v array<double>, n_links long, component_id long")
    for length, _ in sorted(distinct.groupBy("length").count().collect()):
        classes = classes.union(_classes(distinct.where(F.col("length") == length).drop("length"), cosine, recall))
    found = given.join(classes, "v", "left")
    component = F.coalesce("component_id", key)
    return found.select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col(key), F.lit(True)).alias("kept"))
