"""Distinct buyers of any date range, from stored daily sketches instead of the sales.

A sketch is a few kilobytes that stand for a set of persons. Sketches merge, and a
person in several of them counts once, so any range of days is answered from the
summaries of its days. Adding the same sales again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.plans.metrics import filter_period

#: Binary logarithm of a sketch's registers: the standard error is below one percent.
PRECISION = 14


def store_daily_buyers(fact: DataFrame, customers: DataFrame, path: str, mode: str = "append") -> None:
    """Add the buyers of each purchase date to the summaries at ``path``; ``mode`` "overwrite" starts anew.

    Later sales are added by calling this with their part of the fact.
    """
    persons = customers.where("customer_unique_id is not null").select("customer_id", F.col("customer_unique_id").alias("person"))
    bought = fact.where("purchase_date is not null").select(F.col("purchase_date").alias("date"), "customer_id").distinct().join(persons, "customer_id")
    bought.groupBy("date").agg(F.hll_sketch_agg("person", F.lit(PRECISION)).alias("buyers")).write.mode(mode).parquet(path)


def _estimate(sketches: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketches), F.lit(0)).cast("long")


def distinct_buyers(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """One row: the approximate number of distinct persons who bought from ``start`` to ``end``, both included."""
    days = filter_period(spark.read.parquet(path).withColumnRenamed("date", "purchase_date"), start, end)
    return days.agg(_estimate(F.hll_union_agg("buyers")).alias("persons"))


def buyers_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Distinct persons per calendar date: on that day, in the 7 and 30 days ending with it, and up to it.

    Only the daily summaries are read. Their number is that of the days, so one task can merge them in order.
    """
    days = spark.read.parquet(path).groupBy("date").agg(F.hll_union_agg("buyers").alias("buyers"))
    dates = days.agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("date"))
    days = dates.join(days, "date", "left")

    def over(first: int) -> Column:
        return _estimate(F.hll_union_agg("buyers").over(Window.orderBy("date").rowsBetween(first, 0)))

    return days.select("date", over(0).alias("persons_1"), over(-6).alias("persons_7"), over(-29).alias("persons_30"),
                       over(Window.unboundedPreceding).alias("persons_to_date"))
