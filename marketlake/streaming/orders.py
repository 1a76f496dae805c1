"""Incremental cleaning of raw orders: batch merges and a structured stream.

The clean orders table is kept as a folder partitioned by ``batch_id``. A
batch of raw orders is merged by

1. applying the row-local cleaning steps and the customer filter,
2. keeping the first valid row per order id inside the batch, and
3. overwriting the batch's own partition with these rows and their export
   positions.

Of the rows that several batches hold for an order, readers take the one with
the smallest export position. So batches may arrive in any order (Spark streams
files by time stamp, not by name), an earlier row replaces a later one, and no
merge reads what earlier batches stored. A batch replayed after a stop rewrites
exactly the same rows, so nothing is lost or repeated. The result equals cleaning
the whole export at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.rows import keep_first, keep_referenced
from marketlake.plans import cleaning
from marketlake.sources.raw import export_order, null_read_tokens, raw_schema, read_if_stored

BATCH = "batch_id"


def check_stored(spark: SparkSession, path: str) -> None:
    """Raises an error if a table is stored at ``path`` that cannot be read or lacks export positions."""
    stored = read_if_stored(spark, path)
    if stored is not None and schemas.ORDER_COLUMN not in stored.columns:
        raise ValueError(f"{path}: stored rows have no export position; merge the export anew into an empty folder")


def merge_orders_batch(spark: SparkSession, raw_batch: DataFrame, customers: DataFrame, target: str,
                       batch_id: int) -> int:
    """Merge one batch of raw orders into the clean orders folder ``target``.

    ``raw_batch`` has the raw order columns and the export order column.
    Returns the number of orders in the batch.
    """
    check_stored(spark, target)
    df = keep_referenced(cleaning.prepare_orders(raw_batch), "customer_id", customers, "customer_id")
    path = f"{target.rstrip('/')}/{BATCH}={batch_id}"
    cleaning.finish_orders(keep_first(df, ["order_id"]), keep=(schemas.ORDER_COLUMN,)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def read_clean_orders(spark: SparkSession, target: str) -> DataFrame:
    """The merged clean orders table: of each order, the row that comes first in the export."""
    merged = keep_first(spark.read.parquet(target), ["order_id"])
    return merged.select(*[f.name for f in schemas.CLEAN_SCHEMAS["orders"].fields])


def raw_order_stream(spark: SparkSession, source: str, files_per_batch: int = 1,
                     glob: str | None = None) -> DataFrame:
    """Raw orders read as a stream of parquet files, with export order and read-nulls."""
    reader = spark.readStream.schema(raw_schema("orders")).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.parquet(source)
    cols = list(schemas.raw_columns("orders"))
    return null_read_tokens(df.select(*cols, export_order("parquet").alias(schemas.ORDER_COLUMN)), cols)


def stream_clean_orders(spark: SparkSession, source: str, customers: DataFrame, target: str, checkpoint: str,
                        files_per_batch: int = 1, glob: str | None = None, available_now: bool = True):
    """Start a stream that cleans raw order files into the ``target`` folder.

    With ``available_now`` the stream processes what is there and stops;
    otherwise it keeps running. Returns the StreamingQuery.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_orders_batch(spark, batch, customers, target, batch_id)

    writer = (raw_order_stream(spark, source, files_per_batch, glob).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
