"""Packs token documents into fixed windows with little padding.

Every document is cut into full windows and one rest. Rests are packed by
length: combinations of two to four lengths that fill a window are enumerated,
non-negative least squares solves how often each should be used so that the
histogram of lengths is used up, the counts are rounded down, and a greedy pass
packs what is left. All of this works on the histogram, whose size is bounded by
the window; documents only look up their place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.tokens import piece_tokens
from marketlake.llm.words import text_slices

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, id_bytes: int = 4, era: Column | None = None) -> DataFrame:
    """The ids of each document and an end id, cut into full windows and a rest. With `era`, pieces carry its value in a column of that name.

    ids is little-endian and unsigned, with id_bytes bytes per id; two hold vocabularies of up to 65,536 entries. A null text is an empty one: its only id is the end id.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokens(tokenizer)
        for part in text_slices(batches):
            ids, starts = encoder.ids(part["text"])
            ids = np.insert(ids, starts[1:], end_id).astype(f"<u{id_bytes}")
            starts = starts.astype(np.int64) + np.arange(len(starts))
            totals = np.diff(starts)
            counts = -(-totals // window)
            row = np.repeat(np.arange(len(totals)), counts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * window
            length = np.minimum(window, totals[row] - start)
            # pieces stand one after another in ids, so their ends are all the offsets a binary column needs
            offsets = np.concatenate([[0], np.cumsum(length)]) * id_bytes
            data = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
            columns = {"doc_id": part["doc_id"].take(pa.array(row)), "start": start, "length": length, "doc_tokens": totals[row], "ids": data.cast(pa.binary())}
            if "era" in part.schema.names:
                columns["era"] = part["era"].take(pa.array(row))
            yield pa.RecordBatch.from_pydict(columns)
        pa.default_memory_pool().release_unused()  # the worker stays, beside the next stage's sorts

    eras = [] if era is None else [era.cast("int").alias("era")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *eras).mapInArrow(pieces, PIECES + ", era int" * len(eras))


def eras_of(docs: DataFrame, eras: int) -> Column:
    """The era of each row, from 0 to eras - 1: the rows in the order in which they were written, cut into about equal parts.

    docs must be read from Parquet files, which a sorted table fills one after another.
    """
    place = docs.metadataColumn("_metadata")
    file = F.coalesce(F.regexp_extract(place["file_name"], r"^part-(\d+)", 1).try_cast("long"), F.lit(0))
    position = file * 2**32 + place["row_index"]
    cuts = docs.select(F.percentile_approx(position, [i / eras for i in range(1, eras)], 1000)).first()[0] or []
    return sum((F.when(position > cut, 1).otherwise(0) for cut in cuts), F.lit(0))


def combinations(lengths: np.ndarray, window: int, most: int = 4000) -> np.ndarray:
    """Combinations of two to four of the lengths whose sum is the window, zero-padded; at most about `most` of each depth.

    Deeper ones repeat a length, which keeps their number in proportion to the window.
    """
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    found = []
    for repeats in (0, 1, 2):  # a length used 0, 1 or 2 times beside a pair
        for extra in (lengths[:: max(1, len(lengths) * len(lengths) // (2 * most))] if repeats else np.zeros(1, np.int64)):
            rest = window - repeats * extra
            first = lengths[(lengths <= rest - lengths) & (lengths < rest)]
            first = first[present[rest - first]]
            found.append(np.stack([first, rest - first, np.full(len(first), extra if repeats else 0), np.full(len(first), extra if repeats == 2 else 0)], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def nonnegative_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """x >= 0 that minimises |A x - histogram|, where column j of A counts the lengths in pattern j.

    Multiplicative updates keep x non-negative; A is used through its at most four entries a column.
    """
    x = np.full(len(patterns), histogram[1:].sum() / max(1, patterns.size))
    used = patterns > 0
    target = np.where(used, histogram[patterns], 0.0).sum(axis=1)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), minlength=len(histogram))
        x *= target / np.maximum(np.where(used, made[patterns], 0.0).sum(axis=1), 1e-12)
    return x


def packing_plan(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows (length, first, repeats, sequence, offset): the pieces of this length with ranks first to
    first + repeats - 1 go to sequences `sequence` onwards, one each, at this offset. Lengths from 1 to window - 1."""
    left = histogram.astype(np.int64).copy()
    used = np.zeros_like(left)
    plan, sequences = [], 0

    def place(pattern: list[int], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        slots = {}
        for length in pattern:
            plan.append((length, int(used[length] + slots.get(length, 0) * repeats), repeats, sequences, offset))
            slots[length] = slots.get(length, 0) + 1
            offset += length
        for length, times in slots.items():
            used[length] += times * repeats
            left[length] -= times * repeats
        sequences += repeats

    patterns = combinations(np.flatnonzero(left), window)
    if len(patterns):
        for pattern, repeats in zip(patterns.tolist(), np.floor(nonnegative_counts(patterns, left)).astype(int).tolist()):
            pattern = [x for x in pattern if x]
            repeats = min([repeats, *(int(left[x]) // pattern.count(x) for x in pattern)])
            if repeats > 0:
                place(pattern, repeats)
    while (present := np.flatnonzero(left)).size:
        # greedy: the longest piece, then always the longest that still fits
        pattern, room, free = [], window, left.copy()
        while room and (k := np.searchsorted(present, room, side="right")):
            fitting = present[:k][free[present[:k]] > 0]
            if not fitting.size:
                break
            length = int(fitting[-1])
            times = min(int(free[length]), room // length)
            pattern += [length] * times
            free[length] -= times
            room -= times * length
        place(pattern, min(int(left[x]) // pattern.count(x) for x in set(pattern)))
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, window: int = 2048, era: str | None = None) -> DataFrame:
    """Adds sequence_id and offset to pieces of 1 to `window` tokens (columns doc_id, start, length; others are kept).

    Pieces of one sequence follow each other without a gap from offset 0 and never exceed the window. `era` names a
    column of small integers: pieces of different eras share no sequence, and sequences are numbered era by era. Within
    an era the order is free, which leaves room to fill windows.
    Repeated rows are packed each. Reads its input twice, so pass a stored table. An empty input gives no rows.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # one length may hold a large part of all pieces: ranks are counted within (era, length, share)
    keyed = pieces.withColumns({"_era": F.col(era) if era else F.lit(0), "_share": F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)).cast("int")})
    keys = ["_era", "length", "_share"]
    counts = keyed.groupBy(*keys).count()
    before = Window.partitionBy("_era", "length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))))
    histograms: dict[int, np.ndarray] = {}
    for part, length, n in counts.groupBy("_era", "length").agg(F.sum("count")).collect():  # at most `window` rows an era
        histograms.setdefault(part, np.zeros(window + 1, np.int64))[length] = n
    plans, sequences = [np.zeros((0, 6), np.int64)], 0
    for part, histogram in sorted(histograms.items()):
        full, histogram[window] = int(histogram[window]), 0
        plan = np.concatenate([[(window, 0, full, 0, 0)], packing_plan(histogram, window) + [0, 0, 0, full, 0]])
        plans.append(np.insert(plan + [0, 0, 0, sequences, 0], 0, part, axis=1))
        sequences += int((plan[:, 3] + plan[:, 2]).max())
    plan = spark.createDataFrame(np.concatenate(plans).tolist(), "_era int, length long, _first long, _repeats long, _sequence long, _offset long")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "start")) - 1
    # the counts of each key that an interval of ranks meets, so that a piece compares itself with these only
    places = counts.join(F.broadcast(plan), ["_era", "length"]).where(
        (F.col("_first") < F.col("_before") + F.col("count")) & (F.col("_first") + F.col("_repeats") > F.col("_before")))
    places = places.groupBy(*keys).agg(
        F.first("_before").alias("_before"), F.sort_array(F.collect_list(F.struct("_first", "_sequence", "_offset"))).alias("_places"))
    ranked = keyed.withColumn("_rank", rank).join(places, keys)
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    place = F.element_at(F.filter("_places", lambda p: p["_first"] <= F.col("_rank")), -1)
    return ranked.withColumn("_place", place).select(
        *pieces.columns, (F.col("_place._sequence") + F.col("_rank") - F.col("_place._first")).alias("sequence_id"),
        F.col("_place._offset").alias("offset"))
