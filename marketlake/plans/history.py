"""Versions of customers and sellers across dated exports, and the sales of each version.

The history is a folder with three tables, each with a partition for every export:
``places`` holds what the export shows, ``open`` the versions that are valid after it,
and ``closed`` those that it ended. An export is added from the open versions of the one before, and adding it
again gives the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.raw import read_if_stored

PLACE = ("city", "state", "zip_code_prefix")
VERSION = "dimension string, id string, valid_from date, valid_to date, city string, state string, zip_code_prefix long"


def places_of(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Both dimensions as (dimension, id, city, state, zip_code_prefix)."""
    parts = [df.select(F.lit(who).alias("dimension"), F.col(f"{who}_id").alias("id"), F.col(f"{who}_city").alias("city"), F.col(f"{who}_state").alias("state"),
                       F.col(f"{who}_zip_code_prefix").alias("zip_code_prefix")) for who, df in (("customer", customers), ("seller", sellers))]
    return parts[0].unionByName(parts[1])


def _versions(spark: SparkSession, path: str, kind: str) -> DataFrame:
    stored = read_if_stored(spark, f"{path}/{kind}")
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in f"{VERSION}, export date".split(", "))]
    return spark.range(0).select(*empty) if stored is None else stored


def add_export(spark: SparkSession, path: str, places: DataFrame, date: str) -> None:
    """Add the export of ``date`` (yyyy-MM-dd) with one row per dimension and id. Exports are added in the order of their dates.

    A version ends when its id is missing or has another place (nulls are equal); a new or returning id and another place
    start one.
    """
    today, shown_today = F.lit(date).cast("date"), f"{path}/places/export={date}"
    places.write.mode("overwrite").parquet(shown_today)
    places = spark.read.parquet(shown_today)
    earlier = _versions(spark, path, "open").where(F.col("export") < today)
    last = earlier.agg(F.max("export")).first()[0]
    earlier = earlier.where(F.lit(last).cast("date") == F.col("export")).select("dimension", "id", F.col("valid_from"), F.struct(*PLACE).alias("old"))
    both = earlier.join(places.select("dimension", "id", F.struct(*PLACE).alias("new")), ["dimension", "id"], "full")
    same = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    shown = both.where("new IS NOT NULL").select("dimension", "id", F.when(same, F.col("valid_from")).otherwise(today).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "new.*")
    ended = both.where(F.col("old").isNotNull() & ~same).select("dimension", "id", "valid_from", today.alias("valid_to"), "old.*")
    ended.write.mode("overwrite").parquet(f"{path}/closed/export={date}")
    shown.write.mode("overwrite").parquet(f"{path}/open/export={date}")


def dimension_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions so far; those still valid have no valid_to."""
    current = _versions(spark, path, "open")
    last = current.agg(F.max("export")).first()[0]
    current = current.where(F.col("export") == F.lit(last).cast("date"))
    return _versions(spark, path, "closed").unionByName(current).drop("export")


def sales_by_version(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """The versions with ``items``, the fact rows of their id that were bought while they were valid.

    Items are first counted per id and day, so that an id with many sales joins few rows.
    """
    ids = F.array(*[F.struct(F.lit(who).alias("dimension"), F.col(f"{who}_id").alias("id")) for who in ("customer", "seller")])
    sold = fact.where("purchase_date IS NOT NULL").select("purchase_date", F.inline(ids)).groupBy("dimension", "id", "purchase_date").agg(F.count("*").alias("n"))
    valid = (F.col("purchase_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("purchase_date") < F.col("valid_to")))
    items = versions.select("dimension", "id", "valid_from", "valid_to").join(sold, ["dimension", "id"]).where(valid)
    items = items.groupBy("dimension", "id", "valid_from").agg(F.sum("n").alias("items"))
    return versions.join(items, ["dimension", "id", "valid_from"], "left").select(
        "dimension", "id", "valid_from", "valid_to", *PLACE, F.coalesce("items", F.lit(0)).alias("items"))
