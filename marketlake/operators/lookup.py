"""Lookups in the fixed tables of states and order statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import rules


def state_lookup(spark) -> DataFrame:
    """The fixed 27-row state table: code, display name, latitude, longitude."""
    rows = [(code, name, lat, lng) for code, (name, lat, lng) in rules.STATE_INFO.items()]
    return spark.createDataFrame(rows, "state_code string, state_name string, latitude double, longitude double")


def with_state_info(df: DataFrame, code_col: str = "state_code") -> DataFrame:
    """Add state_name (default for unknown codes), latitude and longitude.

    The lookup has a fixed size (one row per state code), so it is broadcast.
    """
    lookup = state_lookup(df.sparkSession).withColumnRenamed("state_code", "_code")
    joined = df.join(F.broadcast(lookup), df[code_col].eqNullSafe(lookup["_code"]), "left").drop("_code")
    return joined.withColumn("state_name", F.coalesce(F.col("state_name"), F.lit(rules.UNKNOWN_STATE_NAME)))


def status_group(c) -> Column:
    """Dashboard status group of an order status (exact lower-case match)."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, statuses in rules.STATUS_GROUPS:
        cond = c.isin(list(statuses))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.DEFAULT_STATUS_GROUP))
