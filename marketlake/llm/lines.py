"""Removes lines that an earlier document holds too.

Two Bloom filters find out which lines may repeat: one remembers every line seen
once, the other those seen a second time. Only lines in the second one are shuffled
again, to confirm exactly that they repeat and to choose the document that keeps
them. A filter for a whole collection would grow with it, so the lines are dealt to
shares by hash, and every share has filters of its own.

Lines are compared by digests of 128 bits: among 10^12 different lines, any two have
the same digest with a probability of about 10^-15.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marketlake.llm.words import text_slices

#: Text bytes per share of documents, and per share of lines.
SHARE_BYTES = 16 << 20
#: Digests looked up in the filters at once.
STEP = 1 << 16
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Stands for a missing doc_id: such documents come last.
LAST = 2**63 - 1


class BloomFilter:
    """A set of digests that never misses a member and rarely takes another digest for one."""

    def __init__(self, capacity: int):
        self.bits = np.zeros(max(64, 2 << capacity.bit_length()), np.uint8)  # 16 bits or more for each member

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        steps = hashes >> np.uint64(32) | np.uint64(1)
        return (hashes[:, None] + steps[:, None] * np.arange(4, dtype=np.uint64)) % np.uint64(8 * len(self.bits))

    def add(self, hashes: np.ndarray) -> None:
        places = self._places(hashes)
        np.bitwise_or.at(self.bits, places >> np.uint64(3), np.left_shift(1, places & np.uint64(7), dtype=np.uint8, casting="unsafe"))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        places = self._places(hashes)
        return (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


@dataclass
class Lines:
    """lines[starts[i]:starts[i + 1]] are the lines of text i; codes are their positions in digests, where short lines have None."""

    lines: pa.Array
    starts: np.ndarray
    codes: np.ndarray
    digests: list[bytes | None]


def split_lines(texts: pa.Array, least: int) -> Lines:
    """The lines of each text, with digests of those that have `least` characters or more beside white space at their ends. A-Z count as a-z."""
    lists = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    starts, lines = np.asarray(lists.offsets).astype(np.int64), lists.flatten()
    keys = pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE)).dictionary_encode()
    long = pc.greater_equal(pc.utf8_length(keys.dictionary), least).to_pylist()
    digests = [xxh3_128_digest(key) if counts else None for key, counts in zip(keys.dictionary.cast(pa.large_binary()).to_pylist(), long)]
    return Lines(lines, starts - starts[0], np.asarray(keys.indices), digests)


def _suspects(table: pa.Table) -> pa.Table:
    """Of one share of lines, those that the second filter holds."""
    hashes = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint64)[::2]
    several = np.asarray(table["first"]) < np.asarray(table["last"])
    once, twice = BloomFilter(len(hashes)), BloomFilter(len(hashes))
    for low in range(0, len(hashes), STEP):
        part = hashes[low:low + STEP]
        _, where, times = np.unique(part, return_inverse=True, return_counts=True)
        twice.add(part[once.has(part) | several[low:low + STEP] | (times[where] > 1)])
        once.add(part)
    return table.filter(pa.array(twice.has(hashes))).drop_columns("share")


def _repeated(texts: DataFrame, least: int, shares: int) -> DataFrame:
    """(home, digest, keeper) of the repeated lines of each home; keeper is the first document that holds the line."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            own = split_lines(part["text"], least)
            counts = np.fromiter((d is not None for d in own.digests), bool, len(own.digests))
            line = np.flatnonzero(counts[own.codes])
            row = pa.array(np.searchsorted(own.starts, line, side="right") - 1)
            yield pa.record_batch([part["home"].take(row), part["doc"].take(row), pa.array(own.digests, pa.binary()).take(pa.array(own.codes[line]))], names=["home", "doc", "digest"])

    # a line counts once for each home, however many of its documents hold it
    lines = texts.mapInArrow(found, "home int, doc long, digest binary").groupBy("digest", "home").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    lines = lines.withColumn("share", F.pmod(F.xxhash64("digest"), F.lit(shares)).cast("int"))
    suspects = lines.groupBy("share").applyInArrow(_suspects, "digest binary, home int, first long, last long")
    same = Window.partitionBy("digest")
    confirmed = suspects.select("home", "digest", "last", F.min("first").over(same).alias("keeper"))
    return confirmed.where("last > keeper").select("home", "digest", "keeper")


def without_repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and kept, the remaining lines joined by line feeds.

    A line with at least `least` characters stays only in the document with the smallest doc_id that holds it, there as
    often as it occurs. White space at its ends and the case of A-Z do not matter. A text that is null or empty is one
    empty line. Rows that share a doc_id are one document; those without one are together the last. Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARE_BYTES))
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    home = F.pmod(F.xxhash64(doc_id, text), F.lit(shares)).cast("int")
    texts = docs.select(home.alias("home"), F.coalesce(doc_id, F.lit(LAST)).alias("doc"), text.alias("text"))

    def cleaned(table: pa.Table, repeated: pa.Table) -> pa.Table:
        keepers = dict(zip(repeated["digest"].to_pylist(), repeated["keeper"].to_pylist()))
        parts = []
        for part in text_slices(table.combine_chunks().to_batches()):
            own = split_lines(part["text"], least)
            keeper = np.fromiter((keepers.get(d, LAST) for d in own.digests), np.int64, len(own.digests))
            n = np.diff(own.starts)
            keep = np.repeat(np.asarray(part["doc"]), n) <= keeper[own.codes]
            offsets = np.concatenate([[0], np.cumsum(keep)])[own.starts]
            kept = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), own.lines.filter(pa.array(keep))), pa.scalar("\n", pa.large_string()))
            parts.append(pa.record_batch([part["doc"], pa.array(n), pa.array(n - np.diff(offsets)), kept.cast(pa.string())], names=["doc", "n_lines", "n_dropped", "kept"]))
        return pa.Table.from_batches(parts)

    found = texts.groupBy("home").cogroup(_repeated(texts, least, shares).groupBy("home")).applyInArrow(cleaned, "doc long, n_lines long, n_dropped long, kept string")
    return found.select(F.when(F.col("doc") != LAST, F.col("doc")).alias("doc_id"), "n_lines", "n_dropped", "kept")
