"""Monthly revenue kept current while raw order items arrive as a stream.

Each micro-batch is cleaned like the batch item job against static cleaned
orders, products and sellers. The first row of an (order, item number) key in
export order decides for the key, even when it is invalid. So every batch stores
its own first row of each key (``batch_id=<n>``) with export position, purchase
month and value, the value being null when the row is invalid. Readers let the
smallest position decide, which makes the result independent of the order in
which files arrive. A batch replayed after a stop overwrites its own partition,
so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.rows import keep_first
from marketlake.plans import cleaning
from marketlake.sources.raw import export_order, null_read_tokens, raw_schema
from marketlake.streaming.orders import BATCH, check_stored

KEYS = ["order_id", "order_item_id"]


def merge_items_batch(spark: SparkSession, raw_batch: DataFrame, orders: DataFrame, products: DataFrame,
                      sellers: DataFrame, target: str, batch_id: int) -> None:
    """Clean one batch of raw items and store what its first row of each key is worth."""
    check_stored(spark, target)
    items = keep_first(cleaning.prepare_order_items(raw_batch, orders, products, sellers), KEYS).withColumns(cleaning.item_money())
    dated = items.join(orders.select("order_id", "order_purchase_timestamp"), "order_id")
    value = F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))
    (dated.select(*KEYS, schemas.ORDER_COLUMN, F.date_format("order_purchase_timestamp", "yyyy-MM").alias("year_month"), value.alias("value"))
     .write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH}={batch_id}"))


def current_monthly_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Monthly revenue so far: (year_month, total_revenue), ascending."""
    decided = keep_first(spark.read.parquet(target), KEYS).where("year_month IS NOT NULL AND value IS NOT NULL")
    return decided.groupBy("year_month").agg(F.sum("value").cast("decimal(28,2)").alias("total_revenue")).orderBy("year_month")


def raw_item_stream(spark: SparkSession, source: str, files_per_batch: int = 1, glob: str | None = None):
    reader = spark.readStream.schema(raw_schema("order_items")).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.parquet(source)
    cols = list(schemas.raw_columns("order_items"))
    return null_read_tokens(df.select(*cols, export_order("parquet").alias(schemas.ORDER_COLUMN)), cols)


def stream_monthly_revenue(spark: SparkSession, source: str, orders: DataFrame, products: DataFrame,
                           sellers: DataFrame, target: str, checkpoint: str, files_per_batch: int = 1,
                           glob: str | None = None, available_now: bool = True):
    """Start the stream; read the result with ``current_monthly_revenue``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_items_batch(spark, batch, orders, products, sellers, target, batch_id)

    writer = (raw_item_stream(spark, source, files_per_batch, glob).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
