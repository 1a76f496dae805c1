"""Near-duplicate texts by SimHash: fingerprints that differ in a few bits are linked.

Every distinct fingerprint is described by its Hamming distances to a fixed set of
reference fingerprints, the pivots. By the triangle inequality two fingerprints
within d bits of each other differ by at most d in every one of these distances, so
a pair with a larger difference is discarded without comparing the fingerprints.
Pairs are formed only between fingerprints that agree in half of six bit blocks,
which d <= 3 differing bits guarantee, and survivors are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.fingerprints import fingerprints
from marketlake.llm.storage import stored

PIVOTS = 16
#: First bits of the six blocks, and the end.
BLOCKS = (0, 11, 22, 33, 44, 54, 64)


def _pivot(i: int) -> int:
    """The i-th reference fingerprint: 64 bits that look random but are always the same."""
    x = (i + 1) * 0x9E3779B97F4A7C15 % 2**64
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    return _signed(x ^ x >> 27)


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _block_keys(bits: int) -> list[Column]:
    """Masks that keep all blocks but `bits` of them: a pair differing in at most `bits` bits is equal under one mask."""
    masks = [sum(((1 << BLOCKS[i + 1]) - (1 << BLOCKS[i])) for i in kept) for kept in combinations(range(6), 6 - bits)]
    return [F.col("f").bitwiseAND(F.lit(_signed(m))) for m in masks]


def close_pairs(distinct: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in column f that differ in 1 to `bits` bits; bits at most 3.

    A value has a bounded number of neighbours (41,664 + 2,016 + 64 for three bits), so pairs grow with the input, not with its square.
    Both sides hold each value once per mask, which Spark's size estimates do not see: merged, they never pass through the driver.
    """
    table = distinct.select("f", *[F.bit_count(F.col("f").bitwiseXOR(F.lit(_pivot(i)))).cast("byte").alias(f"p{i}") for i in range(PIVOTS)])
    keyed = table.select("*", F.posexplode(F.array(*_block_keys(bits))).alias("mask", "key"))
    left, right = keyed.alias("l"), keyed.alias("r")
    near = (F.col("l.mask") == F.col("r.mask")) & (F.col("l.key") == F.col("r.key")) & (F.col("l.f") < F.col("r.f"))
    for i in range(PIVOTS):
        near &= F.abs(F.col(f"l.p{i}") - F.col(f"r.p{i}")) <= bits
    near &= F.bit_count(F.col("l.f").bitwiseXOR(F.col("r.f"))) <= bits
    return left.join(right.hint("merge"), near).select(F.col("l.f").alias("a"), F.col("r.f").alias("b")).distinct()


def _grouped(distinct: DataFrame, bits: int) -> DataFrame:
    """The distinct fingerprints (f, first) with the group that links put them in."""
    linked = components(close_pairs(distinct, bits))
    return distinct.join(linked, distinct.f == linked.node, "left").select("f", "first", F.coalesce("component", "f").alias("group"))


def near_copies(docs: DataFrame, length: int = 3, bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id, the smallest doc_id reachable by links.

    Fingerprints are taken over runs of `length` words. Texts that are null or have no word share fingerprint 0
    and are linked like any others. Repeated rows stay repeated and share their component. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, length))
    distinct = stored(prints.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("first")))
    groups = _grouped(distinct, bits)
    firsts = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    found = groups.join(firsts, "group").select(F.col("f").alias("fingerprint"), "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each(docs: DataFrame, length: int = 3, bits: int = 3) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id; one without a doc_id only if all are.

    Texts without words form a group like any others. Rows may be repeated or share a doc_id.
    """
    row = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = docs.select("doc_id", "text", row.alias("_row"))
    prints = fingerprints(keyed, length, "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row"))
    distinct = stored(prints.groupBy(F.col("fingerprint").alias("f")).agg(first.alias("first")))
    kept = _grouped(distinct, bits).groupBy("group").agg(F.min("first").alias("first")).select("first._row")
    # rows that agree in doc_id and text have the same key: one of them stays
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row.alias("_row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select("doc.*")
