"""Exact quantiles with linear interpolation, computed without gathering a group.

For each group the p-quantile is the value at 0-based rank p * (n - 1) of the
sorted values, interpolated linearly between the two neighbouring order
statistics (the usual "linear" definition of dataframe libraries).

A running count per group would put a whole group (for example every
latitude of a large table) into one task. Instead, values are first combined
into (group, value, count), range-partitioned on (group, value) so that
partitions are balanced by the sampler, and the partitioning is pinned with a
reliable checkpoint. Per-partition totals (a small table) give each
partition's rank offset within its group; only the rows around the wanted
ranks are then located inside their own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import shared_dir


def exact_quantiles(df: DataFrame, groups, value: str, probabilities=(0.25, 0.5, 0.75),
                    partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Per group: one column ``q<i>`` per probability (doubles).

    ``weight`` optionally names a column holding how many times each row's
    value occurs (for input that is already counted).
    """
    groups = list(groups)
    spark = df.sparkSession
    shared_dir(spark)  # makes sure a reliable checkpoint folder is registered
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.filter(F.col(value).isNotNull())
               .groupBy(*groups, F.col(value).cast("double").alias("_x"))
               .agg((F.sum(weight) if weight else F.count(F.lit(1))).cast("long").alias("_c")))
    ranged = (counted.repartitionByRange(partitions, *groups, "_x")
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    # Rows per (partition, group) and each partition's first rank in its group.
    per_part = ranged.groupBy("_pid", *groups).agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_start", F.coalesce(F.sum("_pc").over(before), F.lit(0)))
    totals = per_part.groupBy(*groups).agg(F.sum("_pc").alias("_n"))
    # The two order statistics needed for each probability.
    wanted = totals.select(*groups, "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("q"), F.lit(p).alias("p")) for i, p in enumerate(probabilities)])).alias("_t"))
    wanted = wanted.select(*groups, "_n", F.col("_t.q").alias("_q"),
                           (F.col("_t.p") * (F.col("_n") - 1)).alias("_pos"))
    ranks = wanted.select(*groups, "_q", "_pos", F.explode(F.array(
        F.floor("_pos").cast("long"), F.ceil("_pos").cast("long"))).alias("_rank")).distinct()
    located = ranks.join(per_part, groups).filter(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_pc")))
    # Running count inside each partition's slice of a group (bounded by the
    # partition size), restricted to the partitions that hold a wanted rank.
    needed = located.select("_pid", *groups).distinct()
    within = Window.partitionBy("_pid", *groups).orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    slices = (ranged.join(needed, ["_pid", *groups])
              .withColumn("_cum", F.sum("_c").over(within)))
    hits = (located.join(slices, ["_pid", *groups])
            .filter((F.col("_rank") >= F.col("_start") + F.col("_cum") - F.col("_c"))
                    & (F.col("_rank") < F.col("_start") + F.col("_cum")))
            .select(*groups, "_q", "_pos", "_rank", "_x"))
    lo = hits.filter(F.col("_rank") == F.floor("_pos")).select(*groups, "_q", "_pos", F.col("_x").alias("_lo"))
    hi = hits.filter(F.col("_rank") == F.ceil("_pos")).select(*groups, "_q", F.col("_x").alias("_hi"))
    value_at = (lo.join(hi, [*groups, "_q"])
                .select(*groups, "_q", (F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo")))
                        .alias("_v")))
    pivoted = value_at.groupBy(*groups).agg(*[
        F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(f"q{i}") for i in range(len(probabilities))])
    return totals.select(*groups).join(pivoted, groups, "left")
