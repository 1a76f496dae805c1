"""Embedding columns as numpy matrices inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(id long, v array<double>) of the vectors that can be compared.

    Left out are null vectors, those with null, infinite or NaN components, and those of another length than most.
    """
    v = F.col(column).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite)
    common = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    return found.where(F.size("v") == (common[0].n if common else 0))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def unpacked(data: bytes, rows: int, kind: str = "<f8") -> np.ndarray:
    return np.frombuffer(data, kind).reshape(rows, -1)
