"""Competition ranks within groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import shared_dir


def competition_ranks(df: DataFrame, groups, value: str, alias: str = "rank") -> DataFrame:
    """Adds 1 plus the number of rows of the same group with a higher ``value``; equal values share a rank.

    A window over each group would sort a whole group in one task. Instead, equal values are counted, the counts are
    range-partitioned in ranking order and pinned by a reliable checkpoint, and each range starts after the totals of the
    ranges before it. Null values and null groups are not supported.
    """
    groups = list(groups)
    shared_dir(df.sparkSession)  # makes sure a reliable checkpoint folder is registered
    counted = df.groupBy(*groups, value).agg(F.count("*").alias("_n"))
    ranged = counted.repartitionByRange(*groups, F.desc(value)).withColumn("_range", F.spark_partition_id()).checkpoint()

    def before(keys, order):
        rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(rows), F.lit(0))

    starts = ranged.groupBy(*groups, "_range").agg(F.sum("_n").alias("_n")).select(*groups, "_range", before(groups, F.col("_range")).alias("_start"))
    inside = ranged.select(*groups, value, "_range", before([*groups, "_range"], F.desc(value)).alias("_before"))
    ranks = inside.join(starts, [*groups, "_range"]).select(*groups, value, (F.col("_start") + F.col("_before") + 1).alias(alias))
    return df.join(ranks, [*groups, value])
