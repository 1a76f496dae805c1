"""Mixes sources to target weights along a curriculum that changes over training time.

Each source gets a number of words to contribute (its target) and a schedule: its
rate of words per unit of training time rises or falls linearly while its total
stays the target. Integrating the rate gives the words that the source has
contributed at any time. A document stands at a place in its source's stream of
words, and the inverse of that integral is its position in training. Sorting all
documents by position in ranges gives the training order.

A source whose target exceeds its size is repeated from its start.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = r"\x20\x09-\x0D"
#: Shares of each source, in the order of its stream, whose words are summed before running totals are taken.
SHARES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], slopes: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets from one row per source (source, source_size): adds target and slope.

    Weights and slopes repeat over the sources by code point, null last. The targets
    sum to `share` of all words. None exceeds `most` times its source: what is cut off
    goes to the others by weight, until none is above. That is one common level of
    words per weight, the largest that the sources in order of their limits allow.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (rank % len(values) + 1).cast("int"))
    ranked = sizes.select("*", pick(weights).alias("weight"), pick(slopes).alias("slope"), (F.col("source_size") * most).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    leveled = ranked.withColumn("level", wanted / F.sum("weight").over(after))
    return leveled.select("source", "source_size", "slope", F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def planned(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), slopes: tuple[float, ...] = (-0.5, 0.0, 0.5),
            share: float = 1.5, most: float = 2.0, size: str | None = None) -> DataFrame:
    """One row per row of docs: doc (the row as a struct), size, source_size, target, taken and copies.

    `size` names a column with the word count, if it is known already. taken is the number of the document's words that
    the mix uses, repeats counted; the document at which a source reaches its target may be used in part. copies lists
    (words, position): each use of the document with its training position from 0 to 1; it is empty for unused and for
    empty documents. Null sources form one source; a null text has no words. The order within a
    source is by hash, so reruns agree.
    """
    key = F.coalesce(F.concat(F.lit("="), "doc.source"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rows = rows.select("doc", (F.col(f"doc.{size}") if size else word_count(F.col("doc.text"))).alias("size"), key.alias("key"),
                       F.xxhash64("doc.doc_id").alias("order"))
    rows = rows.withColumn("part", F.pmod(F.shiftright("order", 40), F.lit(SHARES)))
    sums = rows.groupBy("key", "part", F.col("doc.source").alias("source")).agg(F.sum("size").alias("part_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, slopes, share, most)
    targets = targets.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    start = F.sum("part_size").over(Window.partitionBy("key").orderBy("part")) - F.col("part_size")
    parts = sums.select("key", "part", start.alias("part_start")).join(targets, "key")
    begin = F.sum("size").over(Window.partitionBy("key", "part").orderBy("order", "doc.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.join(parts, ["key", "part"]).withColumn("begin", F.col("part_start") + begin - F.col("size"))

    def use(repeat: int) -> Column:
        """Words used and position of one pass over the source."""
        at = F.col("begin") + repeat * F.col("source_size")
        words = F.greatest(F.lit(0), F.least("size", F.round(F.col("target")).cast("long") - at))
        done = at / F.nullif(F.col("target"), F.lit(0.0))
        flat = 1 - F.col("slope")
        return F.struct(words.alias("words"), F.coalesce(F.try_divide(2 * done, flat + F.sqrt(flat * flat + 4 * F.col("slope") * done)), F.lit(0.0)).alias("position"))

    uses = F.filter(F.array(*[use(i) for i in range(math.ceil(most))]), lambda u: u["words"] > 0)
    placed = placed.withColumn("copies", uses)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, u: total + u["words"])
    return placed.select("doc", "size", "source_size", "target", taken.alias("taken"), "copies")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in training order, with the columns of docs; a document used twice stands there twice.

    Where a source reaches its target inside a document, that copy ends after the words still wanted, joined by single spaces.
    """
    uses = planned(docs, **options).select("doc", "size", F.explode("copies").alias("use"))
    words = F.split(F.ltrim(F.col("doc.text"), F.lit(" \t\n\x0b\x0c\r")), f"[{WHITE}]+")
    text = F.when(F.col("use.words") < F.col("size"), F.array_join(F.slice(words, 1, F.col("use.words").cast("int")), " ")).otherwise(F.col("doc.text"))
    ordered = uses.orderBy("use.position", "doc.doc_id")
    return ordered.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
