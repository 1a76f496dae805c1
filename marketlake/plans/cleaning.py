"""Cleaning jobs: raw extracts to the nine clean tables.

Each ``clean_<table>`` takes the raw DataFrame (as read by
``marketlake.sources.raw``, with its export order) and, for child tables, the
cleaned parent DataFrames. The step order is part of the meaning:

* parent filters run before the first-row-per-key step, so a later copy with
  a known parent wins over an earlier orphan copy;
* value checks run after it, so a bad first copy removes its key even when a
  later copy is good;
* timestamp repairs see the earlier repairs.

The exact-copy step that precedes keyed de-duplication is implied by it (an
exact copy has the same key and a later position), so it is only run where no
key follows (geolocation) and in the audit, which counts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import rules, schemas
from marketlake.functions.numbers import keep_within, parse_number, parse_whole, to_money, within
from marketlake.functions.text import (in_domain, lower_sql, normalize_text,
                                       normalize_text_sql, recode, title_case, upper_sql)
from marketlake.functions.timestamps import parse_timestamp, within_period
from marketlake.operators.modes import impute_by_mode
from marketlake.operators.rows import (append_missing, drop_empty_rows, drop_exact_copies,
                                       keep_first, keep_referenced, project_once)

ORDER = schemas.ORDER_COLUMN


def _raw_cols(table):
    return list(schemas.raw_columns(table))


def _project(df: DataFrame, table: str, keep=()) -> DataFrame:
    schema = schemas.CLEAN_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *keep)


# Rules that name a value several times are given a column that an earlier
# projection computed, so that each value is parsed or normalised once per row.

def _place_texts(who: str) -> dict:
    """City, state and zip prefix of customers or sellers as normalised text and number, not yet checked."""
    return {
        f"{who}_city": F.expr(lower_sql(normalize_text_sql(f"{who}_city"))),
        f"{who}_state": F.expr(upper_sql(normalize_text_sql(f"{who}_state"))),
        f"{who}_zip_code_prefix": parse_whole(f"{who}_zip_code_prefix"),
    }


def _checked_places(who: str) -> dict:
    """Known state codes and valid zip prefixes among the ``_place_texts``; others are null."""
    return {
        f"{who}_state": in_domain(f"{who}_state", rules.STATE_CODES),
        f"{who}_zip_code_prefix": keep_within(f"{who}_zip_code_prefix", rules.ZIP_BOUNDS),
    }


def clean_customers(raw: DataFrame) -> DataFrame:
    """One valid row per customer id with standard city, state and zip prefix."""
    df = drop_empty_rows(raw, _raw_cols("customers"))
    # The text rules run before the first-copy step: what follows it is computed again for the modes.
    df = project_once(df, {"customer_id": normalize_text("customer_id"), **_place_texts("customer")}).filter(F.col("customer_id").isNotNull())
    df = df.withColumns({"customer_city": title_case("customer_city"), **_checked_places("customer")})
    df = keep_first(df, ["customer_id"])
    placeholder = (F.coalesce(F.col("customer_id").contains(rules.PLACEHOLDER_MARKER), F.lit(False))
                   & F.col("customer_city").isNull() & F.col("customer_state").isNull())
    df = df.filter(~placeholder)
    df = impute_by_mode(df, "customer_zip_code_prefix", "customer_city", "customer_state")
    return _project(df, "customers")


def clean_sellers(raw: DataFrame) -> DataFrame:
    """One row per seller id with standard city, state and zip prefix."""
    df = drop_empty_rows(raw, _raw_cols("sellers"))
    df = project_once(df, {
        "seller_id": normalize_text("seller_id"),
        **_place_texts("seller"),
    }).filter(F.col("seller_id").isNotNull())
    df = keep_first(df.withColumns(_checked_places("seller")), ["seller_id"])
    df = impute_by_mode(df, "seller_zip_code_prefix", "seller_city", "seller_state")
    df = df.withColumn("seller_city", title_case("seller_city"))
    return _project(df, "sellers")


def clean_products(raw: DataFrame, category_recodes=None) -> DataFrame:
    """One row per product id; category typos fixed; measures numeric and in range."""
    recodes = rules.PRODUCT_CATEGORY_RECODES if category_recodes is None else category_recodes
    df = drop_empty_rows(raw, _raw_cols("products"))
    df = project_once(df, {
        "product_id": normalize_text("product_id"),
        "product_category_name": recode(normalize_text_sql("product_category_name"), recodes),
    }).filter(F.col("product_id").isNotNull())
    df = keep_first(df, ["product_id"])
    bounds = rules.PRODUCT_MEASURE_BOUNDS
    whole = {
        "product_name_length": "product_name_lenght",
        "product_description_length": "product_description_lenght",
        "product_photos_qty": "product_photos_qty",
    }
    measures = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
    df = df.withColumns({**{out: parse_whole(src) for out, src in whole.items()}, **{m: parse_number(m) for m in measures}})
    df = df.withColumns({m: keep_within(m, bounds) for m in (*whole, *measures)})
    return _project(df, "products")


def clean_categories(raw: DataFrame, source_recodes=None, english_recodes=None, seeds=None) -> DataFrame:
    """Normalised lower-case translations, one per source name, plus seeds."""
    source_recodes = rules.CATEGORY_SOURCE_RECODES if source_recodes is None else source_recodes
    english_recodes = rules.CATEGORY_ENGLISH_RECODES if english_recodes is None else english_recodes
    seeds = rules.CATEGORY_SEEDS if seeds is None else seeds
    df = drop_empty_rows(raw, _raw_cols("categories"))
    df = project_once(df, {
        "product_category_name": recode(lower_sql(normalize_text_sql("product_category_name")), source_recodes),
        "product_category_name_english": recode(lower_sql(normalize_text_sql("product_category_name_english")),
                                                english_recodes),
    }).filter(F.col("product_category_name").isNotNull())
    df = _project(keep_first(df, ["product_category_name"]), "categories")
    seed_df = df.sparkSession.createDataFrame(list(seeds), schemas.CLEAN_SCHEMAS["categories"])
    return append_missing(df, seed_df, "product_category_name")


def dedup_geolocation_copies(raw: DataFrame) -> DataFrame:
    """Drop empty rows and exact copies, comparing the zip by numeric value."""
    cols = _raw_cols("geolocation")
    df = drop_empty_rows(raw, cols)
    df = df.withColumn("_zip_value", parse_number("geolocation_zip_code_prefix"))
    key = ["_zip_value"] + [c for c in cols if c != "geolocation_zip_code_prefix"]
    return drop_exact_copies(df.drop(ORDER), key).withColumnRenamed(
        "_zip_value", "geolocation_zip_code_prefix_value")


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """Standard city and state, coordinates in bounds, valid zip; no key."""
    df = dedup_geolocation_copies(raw)
    zip_value = F.col("geolocation_zip_code_prefix_value")
    # Otherwise the checks below would also run before the copies are dropped, or as part of dropping them.
    df = project_once(project_once(df, {}), {
        "geolocation_city": F.expr(lower_sql(normalize_text_sql("geolocation_city"))),
        "geolocation_state": F.expr(upper_sql(normalize_text_sql("geolocation_state"))),
        "geolocation_zip_code_prefix": F.when(within(zip_value, rules.ZIP_BOUNDS) & (zip_value == F.floor(zip_value)),
                                              zip_value.cast("long")),
        "geolocation_lat": parse_number("geolocation_lat"),
        "geolocation_lng": parse_number("geolocation_lng"),
    }).withColumns({
        "geolocation_city": title_case("geolocation_city"),
        "geolocation_state": in_domain("geolocation_state", rules.STATE_CODES),
        "geolocation_lat": keep_within("geolocation_lat", rules.LATITUDE_BOUNDS),
        "geolocation_lng": keep_within("geolocation_lng", rules.LONGITUDE_BOUNDS),
    })
    df = df.dropna(subset=["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"])
    return _project(df, "geolocation")


ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date")


def prepare_orders(raw: DataFrame) -> DataFrame:
    """Row-local order steps before the parent filter: empty rows, ids, status."""
    df = drop_empty_rows(raw, _raw_cols("orders"))
    return project_once(df, {
        "order_id": normalize_text("order_id"),
        "customer_id": normalize_text("customer_id"),
        "order_status": F.expr(lower_sql(normalize_text_sql("order_status"))),
    }).filter(F.col("order_id").isNotNull())


def finish_orders(df: DataFrame, period=rules.ORDER_PERIOD, keep=()) -> DataFrame:
    """Row-local order steps after de-duplication: parse, period, repairs. Columns in ``keep`` stay as they are."""
    df = df.withColumns({c: parse_timestamp(c) for c in ORDER_TIMESTAMPS})
    df = df.withColumns({c: within_period(c, period) for c in ORDER_TIMESTAMPS})
    purchase, approved = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    df = df.withColumn("order_approved_at", F.when(approved < purchase, purchase).otherwise(approved))
    carrier = F.col("order_delivered_carrier_date")
    df = df.withColumn("order_delivered_carrier_date",
                       F.when(carrier < F.col("order_approved_at"), F.lit(None)).otherwise(carrier))
    delivered = F.col("order_delivered_customer_date")
    df = df.withColumn("order_delivered_customer_date",
                       F.when(delivered < F.col("order_delivered_carrier_date"), F.lit(None)).otherwise(delivered))
    return _project(df, "orders", keep)


def clean_orders(raw: DataFrame, customers: DataFrame | None = None, period=rules.ORDER_PERIOD) -> DataFrame:
    """Known customers, first copy per order, parsed and repaired timestamps."""
    df = prepare_orders(raw)
    if customers is not None:
        df = keep_referenced(df, "customer_id", customers, "customer_id")
    return finish_orders(keep_first(df, ["order_id"]), period)


def prepare_order_items(raw: DataFrame, orders=None, products=None, sellers=None) -> DataFrame:
    """Item steps up to the parent filters (before the first-copy step)."""
    df = drop_empty_rows(raw, _raw_cols("order_items"))
    df = project_once(df, {c: normalize_text(c) for c in ("order_id", "product_id", "seller_id")})
    df = df.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    # The three parent filters commute. The large order filter runs last, so
    # that its order_id partitioning also serves the first-copy step (keyed
    # by order_id and item number) and the fact's join to orders.
    for column, parent in (("seller_id", sellers), ("product_id", products), ("order_id", orders)):
        if parent is not None:
            df = keep_referenced(df, column, parent, column)
    return df.withColumn("order_item_id", parse_whole("order_item_id"))


def item_money() -> dict:
    """Price and freight of raw items as money, null when invalid."""
    return {"price": to_money("price", rules.PRICE_BOUNDS), "freight_value": to_money("freight_value", rules.FREIGHT_BOUNDS)}


def finish_order_items(df: DataFrame) -> DataFrame:
    """Item steps after the first-copy step: dates, money bounds, price required."""
    df = project_once(df, {
        "shipping_limit_date": parse_timestamp("shipping_limit_date"),
        **item_money(),
    }).filter(F.col("price").isNotNull())
    return _project(df, "order_items")


def clean_order_items(raw: DataFrame, orders=None, products=None, sellers=None) -> DataFrame:
    """Known order, product and seller; first copy per item; valid money."""
    df = prepare_order_items(raw, orders, products, sellers)
    return finish_order_items(keep_first(df, ["order_id", "order_item_id"]))


def clean_payments(raw: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Known order, first copy per (order, sequence), valid numbers."""
    df = drop_empty_rows(raw, _raw_cols("payments"))
    df = project_once(df, {
        "order_id": normalize_text("order_id"),
        "payment_type": F.expr(lower_sql(normalize_text_sql("payment_type"))),
    }).filter(F.col("order_id").isNotNull())
    if orders is not None:
        df = keep_referenced(df, "order_id", orders, "order_id")
    df = df.withColumn("payment_sequential", parse_whole("payment_sequential"))
    df = keep_first(df, ["order_id", "payment_sequential"])
    df = project_once(df, {
        "payment_sequential": keep_within(F.col("payment_sequential"), rules.PAYMENT_SEQUENCE_BOUNDS),
        "payment_installments": parse_whole("payment_installments"),
        "payment_value": to_money("payment_value", rules.PAYMENT_VALUE_BOUNDS),
    }).filter(F.col("payment_value").isNotNull())
    df = df.withColumn("payment_installments", keep_within("payment_installments", rules.INSTALLMENT_BOUNDS))
    return _project(df, "payments")


def clean_reviews(raw: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Known order, first copy per review id, whole scores 1-5, parsed dates."""
    df = drop_empty_rows(raw, _raw_cols("reviews"))
    df = project_once(df, {c: normalize_text(c) for c in (
        "review_id", "order_id", "review_comment_title", "review_comment_message")})
    df = df.filter(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
    if orders is not None:
        df = keep_referenced(df, "order_id", orders, "order_id")
    df = keep_first(df, ["review_id"])
    df = project_once(df, {"review_score": parse_whole("review_score")})
    df = df.filter(within(F.col("review_score"), rules.REVIEW_SCORE_BOUNDS))
    df = df.withColumns({c: parse_timestamp(c) for c in ("review_creation_date", "review_answer_timestamp")})
    answer = F.col("review_answer_timestamp")
    df = df.withColumn("review_answer_timestamp",
                       F.when(answer < F.col("review_creation_date"), F.lit(None)).otherwise(answer))
    return _project(df, "reviews")
