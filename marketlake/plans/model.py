"""Star schema over the clean tables: seven dimensions and the item fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import round_half_away
from marketlake.operators.modes import group_mode


def dim_zip_codes(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: centroid (6 places), modal city and state, point count.

    City and state modes are chosen independently; ties go to the smallest
    value. The centroid is the exact mean rounded half away from zero.
    """
    zip_col = "geolocation_zip_code_prefix"
    stats = geolocation.groupBy(zip_col).agg(
        F.sum(F.col("geolocation_lat").cast("decimal(30,14)")).alias("_lat_sum"),
        F.sum(F.col("geolocation_lng").cast("decimal(30,14)")).alias("_lng_sum"),
        F.count(F.lit(1)).alias("total_locations"),
    )
    city = group_mode(geolocation, [zip_col], "geolocation_city", "city")
    state = group_mode(geolocation, [zip_col], "geolocation_state", "state")
    return (stats.join(city, zip_col, "left").join(state, zip_col, "left")
            .select(F.col(zip_col).alias("zip_code_prefix"),
                    round_half_away("_lat_sum", "total_locations", 6, 14).cast("double").alias("avg_lat"),
                    round_half_away("_lng_sum", "total_locations", 6, 14).cast("double").alias("avg_lng"),
                    "city", "state", "total_locations"))


def dim_time(orders: DataFrame) -> DataFrame:
    """Calendar attributes of each purchase date that occurs in the orders."""
    d = F.to_date("order_purchase_timestamp")
    return (orders.filter(F.col("order_purchase_timestamp").isNotNull())
            .select(d.alias("date")).distinct()
            .select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                    F.dayofmonth("date").alias("day"), F.quarter("date").alias("quarter"),
                    F.date_format("date", "yyyy-MM").alias("year_month")))


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_city", "customer_state", "customer_zip_code_prefix")


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their English category name (null when untranslated).

    The translation table is a dictionary of category names. The join is a
    plain left join: adaptive execution measures the dictionary after its
    de-duplication shuffle and broadcasts it when it is small, or keeps a
    shuffle join when it is not, without a separate counting job.
    """
    names = categories.select("product_category_name", "product_category_name_english")
    return (products.join(names, "product_category_name", "left")
            .select("product_id", "product_category_name", "product_category_name_english",
                    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"))


def dim_seller(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")


def dim_order(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                         "order_delivered_carrier_date", "order_delivered_customer_date",
                         "order_estimated_delivery_date")


def dim_payment(payments: DataFrame) -> DataFrame:
    """One row per paid order: sorted distinct payment types and the most installments."""
    types = F.array_sort(F.collect_set("payment_type"))
    return (payments.groupBy("order_id")
            .agg(types.alias("_types"), F.max("payment_installments").alias("payment_installments"))
            .select("order_id",
                    F.when(F.size("_types") > 0, F.array_join("_types", ", ")).alias("payment_type"),
                    "payment_installments"))


def fact_order_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per clean item with its order's customer, status and dates."""
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_delivered_customer_date")
    return (order_items.join(o, "order_id", "inner")
            .select("order_id", "order_item_id", "customer_id", "product_id", "seller_id",
                    F.to_date("order_purchase_timestamp").alias("purchase_date"),
                    "price", "freight_value",
                    (F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))).cast("decimal(19,2)")
                    .alias("total_item_value"),
                    "order_status", "order_purchase_timestamp", "order_delivered_customer_date"))


def star_schema(clean: dict) -> dict:
    """All eight objects of the star schema from the clean tables."""
    return {
        "dim_zip_codes": dim_zip_codes(clean["geolocation"]),
        "dim_time": dim_time(clean["orders"]),
        "dim_customer": dim_customer(clean["customers"]),
        "dim_product": dim_product(clean["products"], clean["categories"]),
        "dim_seller": dim_seller(clean["sellers"]),
        "dim_order": dim_order(clean["orders"]),
        "dim_payment": dim_payment(clean["payments"]),
        "fact_order_items": fact_order_items(clean["order_items"], clean["orders"]),
    }
