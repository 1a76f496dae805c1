"""Most-frequent-value aggregation and mode-based imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.rows import project_once


def group_mode(df: DataFrame, keys, value: str, alias: str | None = None) -> DataFrame:
    """Per key, the most frequent non-null ``value``; ties go to the smallest.

    Two aggregation steps: count per (key, value), combined map-side, then pick
    the best count per key. No group's values are ever gathered into one list,
    so a key holding a large share of the rows stays cheap.
    """
    keys = list(keys)
    alias = alias or value
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return _most_frequent(counts, keys, value, alias)


def _most_frequent(counts: DataFrame, keys, value: str, alias: str) -> DataFrame:
    """Per key, the ``value`` with the largest ``_n``; ties go to the smallest."""
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias("_best"))
    return best.select(*keys, F.col("_best.v").alias(alias))


def impute_by_mode(df: DataFrame, value: str, city: str, state: str) -> DataFrame:
    """Fill a null ``value`` with the mode of its (city, state), else of its state.

    Only the non-null values of ``df`` vote; ties go to the smallest value; a
    null city or state never matches a group. The mode tables hold one row per
    (city, state) and per state. Both joins are left to adaptive execution,
    which broadcasts a mode table when its measured size is small and otherwise
    splits skewed cities.
    """
    votes = df.filter(F.col(value).isNotNull() & F.col(state).isNotNull())
    # Both modes read the same counts. Without the projection, a condition on the city would make them two, each from all rows.
    counts = project_once(votes.groupBy(city, state, value).agg(F.count(F.lit(1)).alias("_n")), {})
    by_city = _most_frequent(counts.filter(F.col(city).isNotNull()), [city, state], value, "_mode_city")
    by_state = _most_frequent(counts.groupBy(state, value).agg(F.sum("_n").alias("_n")), [state], value, "_mode_state")
    return (df.join(by_city, on=[city, state], how="left")
              .join(by_state, on=[state], how="left")
              .withColumn(value, F.coalesce(F.col(value), F.col("_mode_city"), F.col("_mode_state")))
              .select(*df.columns))
