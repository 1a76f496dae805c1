"""Row-level table operators: empty rows, copies, first row per key, parents.

Each takes a DataFrame and returns one, so jobs chain them with
``DataFrame.transform``. The export order is the struct column
``schemas.ORDER_COLUMN`` attached when the raw extract was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas

ORDER = schemas.ORDER_COLUMN


def drop_empty_rows(df: DataFrame, columns) -> DataFrame:
    """Drop rows in which every one of ``columns`` is null."""
    return df.dropna(how="all", subset=list(columns))


def drop_exact_copies(df: DataFrame, columns, order_col: str = ORDER) -> DataFrame:
    """Keep the first row (in export order) of each group of identical rows.

    Nulls compare equal. Implemented as an aggregation keyed by all columns, so
    Spark combines copies map-side before the shuffle; a value repeated in a
    third of all rows costs no more than any other.
    """
    columns = list(columns)
    if order_col in df.columns:
        return df.groupBy(*columns).agg(F.min(order_col).alias(order_col))
    return df.dropDuplicates(columns)


def keep_first(df: DataFrame, keys, order_col: str = ORDER) -> DataFrame:
    """Keep the first row per key in export order; null keys equal each other.

    ``row_number() == 1`` lets Spark run a partial per-key limit before the
    shuffle, so each map task sends at most one row per key, however many
    copies a key has.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .filter(F.col("_first_rank") == 1)
              .drop("_first_rank"))


def keep_referenced(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Keep rows whose ``column`` value exists in ``parent``; null never matches."""
    keys = parent.select(F.col(parent_column).alias(column))
    return df.join(keys, on=column, how="left_semi")


def append_missing(df: DataFrame, seed: DataFrame, key: str) -> DataFrame:
    """Append the seed rows whose key is absent from ``df``; existing rows win."""
    missing = seed.join(df.select(key), on=key, how="left_anti")
    return df.unionByName(missing, allowMissingColumns=True)


def project_once(df: DataFrame, columns: dict) -> DataFrame:
    """``df.withColumns(columns)`` whose expressions later filters and joins do not repeat.

    Catalyst pushes conditions on a computed column below the projection and
    copies the whole expression into each of them. For long text rules that
    multiplies the work per row and the size of the plan. Beside a column that
    is not deterministic, the projection is left alone.
    """
    task = "_projected_by"
    return df.withColumns({**columns, task: F.spark_partition_id()}).filter(F.col(task) >= 0).drop(task)
