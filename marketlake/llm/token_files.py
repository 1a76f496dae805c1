"""Token-id files: frequency-ranked ids in a byte-aligned code of variable length.

An id is replaced by its rank among all ids of the collection, the commonest
first, so that frequent ids need one byte. Ranks are written with the fewest
whole bytes (1 to 4); the sizes stand apart from the data, two bits each, four to
a control byte. A reader looks all sizes up in a table by control byte and then
gathers the data bytes with numpy, without a loop over ids.

A data set is two Parquet tables in one folder: `ids` (id by rank) and `blocks`,
whose rows hold runs of consecutive documents in ascending doc_id order: (part,
block) orders the blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.tokens import piece_tokens
from marketlake.llm.words import text_slices

#: Sizes of the four ranks that one control byte describes.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

#: Stands for a null doc_id in the files.
NO_ID = -2**63
ENCODED = "part int, block int, doc_ids binary, n_tokens binary, ids binary"
BLOCKS = "part int, block int, doc_ids binary, n_tokens binary, control binary, data binary"


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of the ranks."""
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = sizes - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that pack_ranks was given."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def encoded_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of consecutive documents with their ids, each document followed by the end id."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_tokens(tokenizer), TaskContext.get().partitionId()
        for block, rows in enumerate(text_slices(batches)):
            ids, starts = encoder.ids(rows["text"])
            ids = np.insert(ids, starts[1:], end_id).astype("<u2" if encoder.type.itemsize == 2 else "<u4")
            doc_ids = np.asarray(pc.fill_null(rows["doc_id"], NO_ID)).astype("<i8")
            yield pa.record_batch([pa.array([x]) for x in (part, block)] + [pa.array([x.tobytes()]) for x in (doc_ids, np.diff(starts).astype("<u4") + np.uint32(1), ids)],
                                  schema=pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.binary()), ("n_tokens", pa.binary()), ("ids", pa.binary())]))

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(blocks, ENCODED)


def _ids(row_ids: bytes, n_tokens: bytes) -> np.ndarray:
    """A block's ids, whose width follows from their number."""
    return np.frombuffer(row_ids, f"<u{len(row_ids) // max(1, int(np.frombuffer(n_tokens, '<u4').sum()))}")


def id_counts(blocks: DataFrame) -> DataFrame:
    """How often each id occurs: id, n."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, sizes in zip(batch["ids"].to_pylist(), batch["n_tokens"].to_pylist()):
                found = np.bincount(_ids(ids, sizes), minlength=len(total))
                found[:len(total)] += total
                total = found
        present = np.flatnonzero(total)
        yield pa.record_batch([pa.array(present), pa.array(total[present])], names=["id", "n"])

    return blocks.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the whole collection to a new folder. A null text is an empty document: its only id is the end id."""
    spark = docs.sparkSession
    blocks = stored(encoded_blocks(docs, tokenizer, end_id), compression="zstd")
    by_rank = [r.id for r in id_counts(blocks).orderBy(F.desc("n"), "id").select("id").collect()]  # at most one row per vocabulary entry
    spark.createDataFrame([(rank, i) for rank, i in enumerate(by_rank)], "rank long, id long").coalesce(1).write.parquet(f"{path}/ids")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(ranks)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                control, data = pack_ranks(shared.value[_ids(row["ids"][0].as_py(), row["n_tokens"][0].as_py())])
                yield pa.record_batch([*row.columns[:4], pa.array([control]), pa.array([data])], names=["part", "block", "doc_ids", "n_tokens", "control", "data"])

    blocks.mapInArrow(pack, BLOCKS).write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian unsigned 32-bit)."""
    ids = np.array([r.id for r in spark.read.parquet(f"{path}/ids").orderBy("rank").collect()], "<u4")
    shared = spark.sparkContext.broadcast(ids)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = [int(np.frombuffer(x, "<u4").sum()) for x in batch["n_tokens"].to_pylist()]
            yield pa.record_batch([batch["part"], batch["block"], pa.array(total, pa.int64())], names=["part", "block", "total"])

    totals = blocks.select("part", "block", "n_tokens").mapInArrow(sizes, "part int, block int, total long")
    # a running sum in two steps: over the parts, of which there are as many as tasks, then within each part
    parts = totals.groupBy("part").agg(F.sum("total").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = F.sum("total").over(Window.partitionBy("part").orderBy("block")) - F.col("total")
    starts = totals.withColumn("start", within).join(parts, "part").select("part", "block", (F.col("start") + F.col("before")).alias("start"))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.frombuffer(row["n_tokens"], "<u4").astype(np.int64)
                ends = np.cumsum(n)
                found = shared.value[unpack_ranks(row["control"], row["data"], int(n.sum()))]
                data = pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(np.concatenate([[0], ends * 4])), pa.py_buffer(found)])
                doc_ids = np.frombuffer(row["doc_ids"], "<i8")
                yield pa.record_batch([pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(row["start"] + ends - n), pa.array(n), pc.cast(data, pa.binary())],
                                      names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).select("start", "n_tokens", "doc_ids", "control", "data").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")
