"""Phrases whose words occur together more often than their parts suggest.

Runs of two and three words are counted in quotient filters. The number of a run,
packed from the numbers of its words, is permuted so that runs spread evenly, and
cut in two: the first bits (the quotient) say where it stands, and only the rest (the
remainder) is stored, with a counter where it is above one. Nothing is lost, since
the permutation can be undone. A filter is sorted, so filters of the same share of
runs are merged into one, which gives the counts over all texts.

Every slice of texts is stored once, as numbers of its own words. The words are
counted over all slices, and those frequent enough to be part of a phrase get a
common number, which goes back to the slices that hold them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.token_files import pack_ranks, unpack_ranks
from marketlake.llm.words import text_slices

#: Word occurrences per share of runs.
SHARE_WORDS = 2 << 20
ENDS = b".,;:!?\n\x0b\x0c\r"
#: What each byte of a text counts as: a line feed ends a piece, a space ends a word, A-Z are a-z.
PLAIN = bytes(10 if b in ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
SLICES = "slice long, lang string, size int, control binary, codes binary, words array<string>, times array<long>"
FILTERS = "share int, size int, runs binary, remainders binary, several binary, control binary, more binary"


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as numbers from 1, with 0 between pieces, and the word of each number."""
    texts = pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).translate(PLAIN), np.uint8)
    inside = (data != 32) & (data != 10)
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(data == 10), starts)
    codes = np.asarray(words.indices) + 1
    return np.insert(codes, np.flatnonzero(np.diff(piece)) + 1, 0), words.dictionary


def _slices(docs: DataFrame) -> DataFrame:
    """Texts of one language in each row: their words, how often each occurs, and all of them as numbers."""

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in text_slices(batches):
            for lang in part["lang"].unique():
                codes, words = numbered_words(part["text"].filter(pc.equal(part["lang"], lang)))
                control, data = pack_ranks(codes)
                times = np.bincount(codes, minlength=len(words) + 1)[1:]
                yield pa.record_batch([pa.array([number]), pa.array([lang.as_py()]), pa.array([len(codes)], pa.int32()), pa.array([control]), pa.array([data]),
                                       pa.array([words.cast(pa.string())], pa.list_(pa.string())), pa.array([times], pa.list_(pa.int64()))],
                                      names=["slice", "lang", "size", "control", "codes", "words", "times"])
                number += 1

    return docs.select(F.coalesce("lang", F.lit("und")).cast("string").alias("lang"), F.col("text").cast("string")).mapInArrow(slices, SLICES)


def _mixed(a: np.ndarray, b: np.ndarray, mask: int) -> np.ndarray:
    x = (a << np.uint64(32) ^ b) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x >> np.uint64(32) & np.uint64(mask)


def permuted(runs: list[np.ndarray], bits: int, back: bool = False) -> list[np.ndarray]:
    """Runs of three numbers below 2**bits each, as others of that kind; `back` undoes it."""
    runs = [x.astype(np.uint64) for x in runs]
    for i in (0, 2, 1, 0) if back else (0, 1, 2, 0):
        runs[i] = runs[i] ^ _mixed(runs[i - 2], runs[i - 1], 2**bits - 1)
    return runs


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits above the lowest `bits`, and these."""
    if bits >= 64:
        return np.zeros_like(keys), keys
    return keys >> np.uint64(bits), keys & np.uint64(2**bits - 1)


def quotient_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> tuple:
    """Sorted different keys below 2**bits with their counts, as about one slot per key.

    In `runs`, the keys of each quotient are as many ones, followed by a zero. Counts of one take a single bit.
    """
    slots = min(bits, len(keys).bit_length() - 1)
    quotient, remainder = _split(keys, bits - slots)
    runs = np.zeros(len(keys) + (1 << slots), np.uint8)
    runs[np.arange(len(keys)) + quotient.astype(np.int64)] = 1
    several = counts > 1
    width = -(-(bits - slots) // 8)
    return (len(keys), np.packbits(runs).tobytes(), remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
            np.packbits(several).tobytes(), *pack_ranks(counts[several]))


def filter_contents(size: int, runs: bytes, remainders: bytes, several: bytes, control: bytes, more: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that quotient_filter was given."""
    slots = min(bits, size.bit_length() - 1)
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8))) - np.arange(size)
    width = -(-(bits - slots) // 8)
    keys = np.zeros((size, 8), np.uint8)
    keys[:, :width] = np.frombuffer(remainders, np.uint8).reshape(size, width)
    keys = keys.view("<u8").ravel()
    if bits - slots < 64:
        keys |= quotient.astype(np.uint64) << np.uint64(bits - slots)
    counts = np.ones(size, np.int64)
    again = np.unpackbits(np.frombuffer(several, np.uint8), count=size).astype(bool)
    counts[again] = unpack_ranks(control, more, int(again.sum()))
    return keys, counts


def _word_numbers(words: DataFrame, least: int) -> DataFrame:
    """(lang, word, f, id) of the words that occur `least` times or more in their language; ids count from 1 without gaps."""
    shares = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = words.groupBy("lang", "word").agg(F.sum("times").alias("f")).where(F.col("f") >= least)
    counted = stored(counted.withColumn("share", F.pmod(F.xxhash64("lang", "word"), F.lit(shares)).cast("int")))
    before = Window.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)  # one row per share
    offsets = counted.groupBy("share").count().select("share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("share").orderBy("lang", "word"))
    return stored(counted.withColumn("rank", rank).join(F.broadcast(offsets), "share").select("lang", "word", "f", (F.col("rank") + F.col("before")).alias("id")))


def _runs(slices: DataFrame, numbers: DataFrame, total: int, largest: int, least: int) -> DataFrame:
    """(a, b, c, f): the runs of words a, b, c that occur `least` times or more; c is 0 in runs of two.

    numbers (home, code, id) has the common number of each frequent word of the slice `home`, up to `largest`.
    """
    bits = largest.bit_length()
    shares = max(int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARE_WORDS))
    # the first bits of a run choose its share, at least so many that the others fit into 64
    first = min(bits, max((shares - 1).bit_length(), 3 * bits - 64))
    rest = 3 * bits - first

    def filters(table: pa.Table, numbers: pa.Table) -> pa.Table:
        rows = []
        for row in table.to_pylist():
            codes = unpack_ranks(row["control"], row["codes"], row["size"])
            common = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
            common[np.asarray(numbers["code"])] = np.asarray(numbers["id"])
            ids = np.concatenate([common[codes], np.zeros(2, np.uint32)])
            pairs = np.flatnonzero((ids[:-2] > 0) & (ids[1:-1] > 0))
            triples = pairs[ids[pairs + 2] > 0]
            at = np.concatenate([pairs, triples])
            third = np.concatenate([np.zeros(len(pairs), np.uint32), ids[triples + 2]])
            a, b, c = permuted([ids[at], ids[at + 1], third], bits)
            share, a = _split(a, bits - first)
            keys = (a << np.uint64(bits) | b) << np.uint64(bits) | c
            order = np.argsort(share.astype(np.uint16 if first <= 16 else np.uint32), kind="stable")
            share, keys = share[order], keys[order]
            cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(share)]
            for low, high in zip(cuts, cuts[1:]):
                if high > low:
                    rows.append((int(share[low]), *quotient_filter(*np.unique(keys[low:high], return_counts=True), rest)))
        return pa.table([pa.array(c, pa.int32() if i < 2 else pa.binary()) for i, c in enumerate(zip(*rows) if rows else [[]] * 7)],
                        names=["share", "size", "runs", "remainders", "several", "control", "more"])

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        parts = [filter_contents(*(row[c] for c in ("size", "runs", "remainders", "several", "control", "more")), rest) for row in table.to_pylist()]
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first_of = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.add.reduceat(counts[order], first_of)
        keys, counts = keys[first_of][counts >= least], counts[counts >= least]
        keys, c = _split(keys, bits)
        a, b = _split(keys, bits)
        a |= np.uint64(key[0].as_py()) << np.uint64(bits - first)
        return pa.table([*(pa.array(x.astype(np.int64)) for x in permuted([a, b, c], bits, back=True)), pa.array(counts)], names=["a", "b", "c", "f"])

    found = slices.select("slice", "size", "control", "codes").groupBy("slice").cogroup(numbers.groupBy("home")).applyInArrow(filters, FILTERS)
    return found.groupBy("share").applyInArrow(merged, "a long, b long, c long, f long")


def _score(f: str, left: str, right: str) -> Column:
    """floor(1000000 * f * f / (left * right)), exactly."""
    f, left, right = (f"cast({x} as decimal(19,0))" for x in (f, left, right))
    return F.expr(f"({f} * {f} * 1000000) div ({left} * {right})")


def phrases(docs: DataFrame, least: int = 10, most: int = 2000, within: int = 50) -> DataFrame:
    """The `most` best phrases of two or three words in each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut into pieces at .,;:!? and line breaks, and pieces into words at spaces and tabs; A-Z count as a-z. a is the
    number of times that the phrase occurs, at least `least`, l and r those of its two parts, n that of all words of the
    language. The score is a * a / (l * r) in millionths, rounded down, for the cut that gives the lowest, the earlier one on
    ties. A phrase goes if a longer one that contains it occurs at least `within` percent as often. Ties in score go to
    the more frequent phrase, then to the first in byte order. Null texts have no words, and a null lang is "und". Repeated
    rows count each; other columns are ignored.
    """
    slices = stored(_slices(docs), compression="zstd")
    words = slices.select("slice", "lang", F.posexplode(F.arrays_zip("words", "times")).alias("code", "w")).select(
        "slice", "lang", (F.col("code") + 1).alias("code"), F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    numbers = _word_numbers(words, least)
    largest = numbers.agg(F.max("id")).first()[0] or 1
    totals = slices.groupBy("lang").agg(F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda s, x: s + x)).alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    own = words.join(numbers, ["lang", "word"]).select(F.col("slice").alias("home"), "code", "id")
    runs = stored(_runs(slices, own, total, largest, least))

    one, other = (numbers.select(F.col("id").alias(x), F.col("word").alias(f"word_{x}"), F.col("f").alias(f"f_{x}"), *([F.col("lang")] if x == "a" else [])) for x in "ab")
    pairs = stored(runs.where("c = 0").drop("c").join(one, "a").join(other, "b"))
    triples = runs.where("c > 0").join(pairs.withColumnRenamed("f", "f_ab").withColumnRenamed("f_b", "f_middle"), ["a", "b"]).join(
        pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("f").alias("f_bc"), F.col("f_b").alias("f_c"), F.col("word_b").alias("word_c")), ["b", "c"])
    longer = runs.where("c > 0")
    longer = longer.select("a", "b", "f").union(longer.select("b", "c", "f")).groupBy("a", "b").agg(F.max("f").alias("f_longer"))
    pairs = pairs.join(longer, ["a", "b"], "left").where(F.coalesce(100 * F.col("f_longer") < within * F.col("f"), F.lit(True))).select(
        "lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("f").alias("a"), F.col("f_a").alias("l"), F.col("f_b").alias("r"), _score("f", "f_a", "f_b").alias("score"))
    early, late = _score("f", "f_a", "f_bc"), _score("f", "f_ab", "f_c")
    triples = triples.withColumns({"early": early, "late": late}).withColumn("cut", F.col("early") <= F.col("late")).select(
        "lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("f").alias("a"), F.when(F.col("cut"), F.col("f_a")).otherwise(F.col("f_ab")).alias("l"),
        F.when(F.col("cut"), F.col("f_bc")).otherwise(F.col("f_c")).alias("r"), F.least("early", "late").alias("score"))
    # a language may hold most phrases, and many may tie: ranks are taken within ranges of the final order
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    found = stored(pairs.union(triples).repartitionByRange("lang", *order).withColumn("range", F.spark_partition_id()))
    before = F.sum("count").over(Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = found.groupBy("lang", "range").count().withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < most)
    rank = F.row_number().over(Window.partitionBy("lang", "range").orderBy(*order))
    best = found.join(ranges, ["lang", "range"]).withColumn("rank", rank + F.col("before")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
