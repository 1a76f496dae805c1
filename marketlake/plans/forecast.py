"""Delivery times learned from past orders.

A forecast is the median time of all learned orders, corrected step by step by what
is known at the purchase: the lane from seller state to customer state, the seller,
the customer's region and the weekday. Each correction is the median of what the
steps before it leave unexplained, held back where few orders speak for it. The
model is a folder of small tables, so that it predicts new orders without learning again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Corrections in the order in which they are learned.
STEPS = ("lane", "seller", "region", "weekday")
#: A correction learned from this many orders counts half.
HALF_TRUSTED = 20
LEARNED = "value string, orders long, days double"


def _days_until(column: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, order_purchase_timestamp, {column})") / 86_400_000_000


def known_at_purchase(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """The orders with a text column for each step, null where unknown. Of several sellers the first by id counts."""
    first = items.groupBy("order_id").agg(F.min("seller_id").alias("seller")).join(
        sellers.select(F.col("seller_id").alias("seller"), "seller_state"), "seller", "left")
    places = customers.select("customer_id", "customer_state", F.floor(F.col("customer_zip_code_prefix") / 1000).cast("string").alias("region"))
    found = orders.join(first, "order_id", "left").join(places, "customer_id", "left")
    return found.withColumn("lane", F.concat("seller_state", F.lit(">"), "customer_state")).withColumn(
        "weekday", F.dayofweek("order_purchase_timestamp").cast("string")).drop("seller_state", "customer_state")


def _corrected(orders: DataFrame, path: str, steps: tuple[str, ...]) -> DataFrame:
    """The orders with ``predicted_days`` from the median of all and the corrections of the given steps."""
    spark = orders.sparkSession
    whole = spark.read.schema(LEARNED).parquet(f"{path}/all").first()
    orders = orders.withColumn("predicted_days", F.lit(whole.days if whole else 0.0))
    for step in steps:
        learned = spark.read.schema(LEARNED).parquet(f"{path}/{step}").select(F.col("value").alias(step), "days")
        orders = orders.join(learned, step, "left").withColumn("predicted_days", F.col("predicted_days") + F.coalesce("days", F.lit(0.0))).drop("days")
    return orders


def learn_delivery_times(known: DataFrame, cutoff: str, path: str) -> None:
    """Write the model to the new folder ``path``, from orders (see known_at_purchase) delivered before ``cutoff``.

    Times are rounded to tenths of a day, so that an exact median holds few values however many orders a group has.
    Without any such order the model predicts zero days.
    """
    spark = known.sparkSession
    days = _days_until("order_delivered_customer_date")
    past = known.where((F.col("order_delivered_customer_date") < F.lit(cutoff).cast("timestamp_ntz")) & (days >= 0))
    past.select(*STEPS, days.alias("actual_days")).write.parquet(f"{path}/past")
    past = spark.read.parquet(f"{path}/past")
    median = F.median(F.round("actual_days", 1))
    past.agg(F.count("*").alias("orders"), median.alias("days")).where("orders > 0").select(F.lit("").alias("value"), "orders", "days").write.parquet(f"{path}/all")
    for number, step in enumerate(STEPS):
        left = _corrected(past, path, STEPS[:number]).where(F.col(step).isNotNull())
        left = left.groupBy(F.col(step).alias("value")).agg(F.count("*").alias("orders"), F.median(F.round(F.col("actual_days") - F.col("predicted_days"), 1)).alias("days"))
        left.withColumn("days", F.col("days") * F.col("orders") / (F.col("orders") + HALF_TRUSTED)).write.parquet(f"{path}/{step}")


def predict_delivery_times(known: DataFrame, path: str) -> DataFrame:
    """(order_id, predicted_days, actual_days, estimated_days) for every given order, by the model in ``path``.

    Days count from the purchase. Only what is known at the purchase decides a prediction, which is never null or negative.
    """
    return _corrected(known, path, STEPS).select(
        "order_id", F.greatest("predicted_days", F.lit(0.0)).alias("predicted_days"),
        _days_until("order_delivered_customer_date").alias("actual_days"), _days_until("order_estimated_delivery_date").alias("estimated_days"))
