"""Table layouts: raw extracts, clean tables, keys and relationships."""

from __future__ import annotations

from pyspark.sql import types as T

# Short table name -> (raw extract name, declared raw columns without noise_flag).
RAW_TABLES = {
    "customers": ("raw_customers", (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state")),
    "orders": ("raw_orders", (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")),
    "order_items": ("raw_order_items", (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value")),
    "payments": ("raw_payments", (
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value")),
    "reviews": ("raw_reviews", (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date",
        "review_answer_timestamp")),
    "products": ("raw_products", (
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm")),
    "sellers": ("raw_sellers", (
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    "geolocation": ("raw_geolocation", (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state")),
    "categories": ("raw_category_translation", (
        "product_category_name", "product_category_name_english")),
}

TABLE_ORDER = ("customers", "orders", "order_items", "payments", "reviews",
               "products", "sellers", "geolocation", "categories")

NOISE_COLUMN = "noise_flag"
# Export position of a raw row: (source file path, row index in the file).
ORDER_COLUMN = "_export_order"

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLEAN_SCHEMAS = {
    "customers": _schema(("customer_id", _S), ("customer_unique_id", _S),
                         ("customer_zip_code_prefix", _L), ("customer_city", _S),
                         ("customer_state", _S)),
    "orders": _schema(("order_id", _S), ("customer_id", _S), ("order_status", _S),
                      ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
                      ("order_delivered_carrier_date", _TS),
                      ("order_delivered_customer_date", _TS),
                      ("order_estimated_delivery_date", _TS)),
    "order_items": _schema(("order_id", _S), ("order_item_id", _L), ("product_id", _S),
                           ("seller_id", _S), ("shipping_limit_date", _TS),
                           ("price", _MONEY), ("freight_value", _MONEY)),
    "payments": _schema(("order_id", _S), ("payment_sequential", _L),
                        ("payment_type", _S), ("payment_installments", _L),
                        ("payment_value", _MONEY)),
    "reviews": _schema(("review_id", _S), ("order_id", _S), ("review_score", _L),
                       ("review_comment_title", _S), ("review_comment_message", _S),
                       ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "products": _schema(("product_id", _S), ("product_category_name", _S),
                        ("product_name_length", _L), ("product_description_length", _L),
                        ("product_photos_qty", _L), ("product_weight_g", _D),
                        ("product_length_cm", _D), ("product_height_cm", _D),
                        ("product_width_cm", _D)),
    "sellers": _schema(("seller_id", _S), ("seller_zip_code_prefix", _L),
                       ("seller_city", _S), ("seller_state", _S)),
    "geolocation": _schema(("geolocation_zip_code_prefix", _L), ("geolocation_lat", _D),
                           ("geolocation_lng", _D), ("geolocation_city", _S),
                           ("geolocation_state", _S)),
    "categories": _schema(("product_category_name", _S),
                          ("product_category_name_english", _S)),
}

# Declared constraints of the published clean tables.
REQUIRED_COLUMNS = {
    "categories": ("product_category_name", "product_category_name_english"),
    "customers": ("customer_id",),
    "orders": ("order_id", "customer_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_items": ("order_id", "order_item_id", "product_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id", "review_score"),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
}

PRIMARY_KEYS = {
    "categories": ("product_category_name",),
    "customers": ("customer_id",),
    "orders": ("order_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id",),
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("products", "product_category_name", "categories", "product_category_name"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("reviews", "order_id", "orders", "order_id"),
)

# Raw keys used by the duplicate-key profile (untrimmed raw values).
RAW_KEYS = {
    "customers": ("customer_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "categories": ("product_category_name",),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"),
}

# Raw columns that hold numbers, profiled with numeric statistics.
RAW_NUMERIC_COLUMNS = {
    "customers": ("customer_zip_code_prefix",),
    "orders": (),
    "order_items": ("price", "freight_value"),
    "payments": ("payment_sequential", "payment_installments", "payment_value"),
    "reviews": ("review_score",),
    "products": ("product_name_lenght", "product_description_lenght", "product_photos_qty",
                 "product_weight_g", "product_length_cm", "product_height_cm",
                 "product_width_cm"),
    "sellers": ("seller_zip_code_prefix",),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    "categories": (),
}


def raw_name(table: str) -> str:
    return RAW_TABLES[table][0]


def raw_columns(table: str) -> tuple:
    return RAW_TABLES[table][1] + (NOISE_COLUMN,)
