"""Places: misspelt city names and the sellers nearest to each customer prefix."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.plans.insights import EARTH_RADIUS_KM, distance_km
from marketlake.session import run_dir


def _deletions(text: str, most: int) -> Column:
    """The text and all others that deleting up to ``most`` of its characters gives."""
    found = current = F.array(F.col(text))
    for _ in range(most):
        current = F.array_distinct(F.flatten(F.transform(current, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t)))))))
        found = F.array_union(found, current)
    return found


def city_spelling_repair(people: DataFrame, zip_codes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Each (city, state) of ``people`` with the nearest known city of its state: city, state, repaired_city, distance, rows.

    Two names within ``max_distance`` edits have a common text that deleting so many characters from each gives. Names are
    joined on these texts, so that only similar ones meet, and their distance is then measured. Without a known city within
    reach a name stays, with a null distance. Ties go to the first name in binary order. Nulls are left out.
    """
    names = people.where("city IS NOT NULL AND state IS NOT NULL").groupBy("city", "state").agg(F.count("*").alias("rows"))
    known = zip_codes.where("city IS NOT NULL AND state IS NOT NULL").select(F.col("city").alias("known"), F.col("state").alias("known_state")).distinct()
    left = names.select("city", "state", F.explode(_deletions("city", max_distance)).alias("part"))
    right = known.select("known", F.col("known_state").alias("state"), F.explode(_deletions("known", max_distance)).alias("part"))
    met = left.join(right, ["state", "part"]).select("city", "state", "known").distinct()
    met = met.withColumn("distance", F.levenshtein("city", "known").cast("long")).where(F.col("distance") <= max_distance)
    best = met.groupBy("city", "state").agg(F.min(F.struct("distance", "known")).alias("best"))
    return names.join(best, ["city", "state"], "left").select("city", "state", F.coalesce("best.known", "city").alias("repaired_city"), F.col("best.distance").alias("distance"), "rows")


#: Side of the grid cells in degrees, round by round. Three cells of the last size go all around.
CELL_DEGREES = [120 / 2**i for i in range(7, -1, -1)]


def _cells(size: float) -> tuple[Column, Column]:
    return F.floor((F.col("lat") + 90) / size), F.floor((F.col("lng") + 180) / size)


def nearest_sellers(customers: DataFrame, sellers: DataFrame, zip_codes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest sellers of each customer zip prefix: zip_code_prefix, seller_rank, seller_id, distance_km.

    Sellers are looked up in the grid cell of the prefix and the eight around it. A prefix is finished when its k-th
    seller is nearer than anything outside these cells can be; the others look again in cells twice as wide. Sellers at the
    same distance are ordered by id, so of each seller prefix only the first k can matter. Prefixes without a place are left out.
    """
    spark = customers.sparkSession
    path = run_dir(spark, "nearest-sellers")
    zip_codes.where("avg_lat IS NOT NULL AND avg_lng IS NOT NULL").select("zip_code_prefix", F.col("avg_lat").alias("lat"), F.col("avg_lng").alias("lng")).write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")
    rank = F.row_number().over(Window.partitionBy("seller_zip_code_prefix").orderBy("seller_id"))
    first = sellers.where("seller_id IS NOT NULL").withColumn("rank", rank).where(F.col("rank") <= k)
    first.join(places, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix")).select("seller_id", "lat", "lng").write.parquet(f"{path}/sellers")
    customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct().join(places, "zip_code_prefix").write.parquet(f"{path}/open-0")
    placed = spark.read.parquet(f"{path}/sellers")
    finished = []
    for number, size in enumerate(CELL_DEGREES):
        open_ = spark.read.parquet(f"{path}/open-{number}")
        row, column = _cells(size)
        around = math.ceil(360 / size)
        near = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda i: F.transform(
            F.sequence(F.lit(-1), F.lit(1)), lambda j: F.struct((row + i).alias("row"), F.pmod(column + j, F.lit(around)).alias("column"))))))
        left = open_.select("zip_code_prefix", F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng"), F.explode(near).alias("cell"))
        right = placed.select("seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"), F.struct(row.alias("row"), F.pmod(column, F.lit(around)).alias("column")).alias("cell"))
        order = F.row_number().over(Window.partitionBy("zip_code_prefix").orderBy("distance_km", "seller_id"))
        found = left.join(right, "cell").withColumn("distance_km", distance_km()).withColumn("seller_rank", order).where(F.col("seller_rank") <= k)
        found.select("zip_code_prefix", "customer_lat", F.col("seller_rank").cast("long").alias("seller_rank"), "seller_id", "distance_km").write.parquet(f"{path}/found-{number}")
        found = spark.read.parquet(f"{path}/found-{number}")
        if size == CELL_DEGREES[-1]:
            finished.append(found)
            break
        # whatever lies outside is a cell's side away in latitude, or beyond the meridian at that distance
        reach = math.radians(size)
        outside = EARTH_RADIUS_KM * F.least(F.lit(reach), F.asin(F.sin(F.lit(min(reach, math.pi / 2))) * F.cos(F.radians("customer_lat"))))
        done = found.where((F.col("seller_rank") == k) & (F.col("distance_km") < outside)).select("zip_code_prefix")
        finished.append(found.join(done, "zip_code_prefix", "left_semi"))
        open_.join(done, "zip_code_prefix", "left_anti").write.parquet(f"{path}/open-{number + 1}")
        if spark.read.parquet(f"{path}/open-{number + 1}").isEmpty():
            break
    return reduce(DataFrame.union, finished).select("zip_code_prefix", "seller_rank", "seller_id", "distance_km")
