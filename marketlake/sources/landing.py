"""Lands nightly CSV exports as raw tables, value for value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.sources.raw import ORDER, export_order, null_read_tokens, raw_path, raw_schema, read_csv_export


def land_csv_extracts(spark: SparkSession, export_base: str, raw_base: str) -> DataFrame:
    """Write ``<export_base>/raw_<table>.csv`` as ``<raw_base>/raw_<table>.parquet``, replacing earlier ones.

    Read-null tokens become null; every other value stays as it is. Files and rows keep the export order, which
    the cleaners need to find first copies. Returns (table_name, column_name, rows, non_null, characters).
    """
    parts = []
    for table in schemas.TABLE_ORDER:
        columns = list(schemas.raw_columns(table))
        rows = read_csv_export(spark, raw_path(export_base, table, "csv"))
        rows = null_read_tokens(rows.select(*columns, export_order("csv").alias(ORDER)), columns)
        path = raw_path(raw_base, table)
        rows.orderBy(ORDER).select(*columns).write.mode("overwrite").parquet(path)
        measures = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("rows"), F.count(c).alias("non_null"),
                             F.coalesce(F.sum(F.char_length(c)), F.lit(0)).alias("characters")) for c in columns]
        landed = spark.read.schema(raw_schema(table)).parquet(path)
        parts.append(landed.agg(F.array(*measures).alias("m")).select(F.lit(table).alias("table_name"), F.inline("m")))
    return reduce(DataFrame.unionByName, parts)
