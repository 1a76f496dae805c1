"""Differences between two exports of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas


def table_changes(old: DataFrame, new: DataFrame, columns, keys) -> DataFrame:
    """(record, change, copies) for every record that the two tables hold a different number of times.

    A record is a row's values joined with '|', null being empty. copies is positive for added rows. The change is
    "inserted" if the old table has no row with the record's key, "deleted" if the new one has none, else "changed"; null
    keys are equal. Copies are counted before the shuffle, so a row or key with many copies is cheap. Each record is
    shuffled once, and each key once more.
    """
    record = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in columns]).alias("record")
    sides = [df.select(record, *keys, F.lit(sign).alias("side")) for df, sign in ((old, -1), (new, 1))]
    rows = sides[0].union(sides[1])
    known = rows.groupBy(*[F.col(k).alias(f"known_{k}") for k in keys]).agg(F.max(F.col("side") < 0).alias("in_old"), F.max(F.col("side") > 0).alias("in_new"))
    # values that contain '|' can make different rows one record
    changed = rows.groupBy("record").agg(F.sum("side").alias("copies"), F.min(F.struct(*keys)).alias("key")).where("copies <> 0")
    found = changed.join(known, reduce(lambda a, b: a & b, [F.col(f"key.{k}").eqNullSafe(F.col(f"known_{k}")) for k in keys]))
    change = F.when(~F.col("in_old"), "inserted").when(~F.col("in_new"), "deleted").otherwise("changed")
    return found.select("record", change.alias("change"), F.col("copies").cast("long").alias("copies"))


def export_changes(old: dict, new: dict) -> DataFrame:
    """The changes of all nine raw tables from one export to the next: (table_name, record, change, copies)."""
    parts = [table_changes(old[t], new[t], schemas.raw_columns(t), schemas.RAW_KEYS[t]).select(F.lit(schemas.raw_name(t)).alias("table_name"), "record", "change", "copies")
             for t in schemas.TABLE_ORDER]
    return reduce(DataFrame.union, parts)
