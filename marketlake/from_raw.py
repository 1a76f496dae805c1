"""Every job as a function of (spark, base): raw extracts under ``base`` in, DataFrame out.

``base`` is a folder holding the nine raw extracts (``raw_customers.parquet``
and so on). Each function reads them, cleans the tables it needs (children
always against cleaned parents), builds the star schema where needed and runs
one job. Everything is lazy until the caller acts on the result.

With the session setting ``marketlake.read.format`` set to ``csv``, the extracts
are CSV exports with a header instead (``raw_customers.csv`` and so on, files or
folders). The two stream jobs always read Parquet.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans import approx, buyers, cleaning, discovery, forecast, geography, insights, integrity, metrics, model, profiling, warehouse
from marketlake.session import remove_run_dir, run_dir, stable_dir
from marketlake.sources.raw import raw_path, read_raw_catalog
from marketlake.streaming import orders as order_stream
from marketlake.streaming import revenue as revenue_stream


class LazyTables(dict):
    """A dict whose entries are built on first access (and then kept).

    Jobs only build the plans of the tables they use: a metric over the fact
    never plans reviews or geolocation.
    """

    def __init__(self, builders: dict):
        super().__init__()
        self._builders = builders

    def __missing__(self, key):
        value = self._builders[key]()
        self[key] = value
        return value

    def __contains__(self, key):
        return key in self._builders

    def __iter__(self):
        return iter(self._builders)

    def __len__(self):
        return len(self._builders)

    def keys(self):
        return self._builders.keys()

    def items(self):
        return [(k, self[k]) for k in self._builders]

    def values(self):
        return [self[k] for k in self._builders]


def raw_tables(spark: SparkSession, base: str) -> dict:
    builders = {t: (lambda t=t: read_raw_catalog(spark, base, tables=(t,))[t]) for t in schemas.TABLE_ORDER}
    return LazyTables(builders)


def clean(spark: SparkSession, base: str) -> dict:
    """The nine clean tables (lazy) from the raw extracts, children against cleaned parents."""
    raw = raw_tables(spark, base)
    c = LazyTables({
        "customers": lambda: cleaning.clean_customers(raw["customers"]),
        "products": lambda: cleaning.clean_products(raw["products"]),
        "sellers": lambda: cleaning.clean_sellers(raw["sellers"]),
        "categories": lambda: cleaning.clean_categories(raw["categories"]),
        "geolocation": lambda: cleaning.clean_geolocation(raw["geolocation"]),
        "orders": lambda: cleaning.clean_orders(raw["orders"], c["customers"]),
        "order_items": lambda: cleaning.clean_order_items(raw["order_items"], c["orders"], c["products"],
                                                          c["sellers"]),
        "payments": lambda: cleaning.clean_payments(raw["payments"], c["orders"]),
        "reviews": lambda: cleaning.clean_reviews(raw["reviews"], c["orders"]),
    })
    return c


def star(spark: SparkSession, base: str) -> dict:
    """The eight star-schema objects (lazy) from the raw extracts."""
    c = clean(spark, base)
    return LazyTables({
        "dim_zip_codes": lambda: model.dim_zip_codes(c["geolocation"]),
        "dim_time": lambda: model.dim_time(c["orders"]),
        "dim_customer": lambda: model.dim_customer(c["customers"]),
        "dim_product": lambda: model.dim_product(c["products"], c["categories"]),
        "dim_seller": lambda: model.dim_seller(c["sellers"]),
        "dim_order": lambda: model.dim_order(c["orders"]),
        "dim_payment": lambda: model.dim_payment(c["payments"]),
        "fact_order_items": lambda: model.fact_order_items(c["order_items"], c["orders"]),
    })


# ---- text, numbers and dates -------------------------------------------------

def _distinct_values(frames_and_columns) -> DataFrame:
    parts = [df.select(F.col(c).alias("raw_value")) for df, c in frames_and_columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("raw_value").isNotNull()).distinct()


def normalize_text(spark, base):
    """Each distinct raw city text and its normalised form."""
    from marketlake.functions.text import normalize_text as norm
    raw = read_raw_catalog(spark, base, tables=("customers", "sellers", "geolocation"), with_order=False)
    values = _distinct_values([(raw["customers"], "customer_city"), (raw["sellers"], "seller_city"),
                               (raw["geolocation"], "geolocation_city")])
    return values.select("raw_value", norm("raw_value").alias("clean_value"))


def parse_timestamps(spark, base):
    """Each distinct raw order timestamp text and the timestamp it denotes."""
    from marketlake.functions.timestamps import parse_timestamp
    orders = read_raw_catalog(spark, base, tables=("orders",), with_order=False)["orders"]
    values = _distinct_values([(orders, c) for c in cleaning.ORDER_TIMESTAMPS])
    return values.select("raw_value", parse_timestamp("raw_value").alias("parsed"))


def coerce_numeric(spark, base):
    """Each distinct raw money text and its number (null for junk)."""
    from marketlake.functions.numbers import parse_number
    raw = read_raw_catalog(spark, base, tables=("order_items", "payments"), with_order=False)
    values = _distinct_values([(raw["order_items"], "price"), (raw["order_items"], "freight_value"),
                               (raw["payments"], "payment_value")])
    return values.select("raw_value", parse_number("raw_value").alias("number"))


# ---- cleaning ----------------------------------------------------------------

def clean_customers(spark, base):
    return cleaning.clean_customers(raw_tables(spark, base)["customers"])


def clean_sellers(spark, base):
    return cleaning.clean_sellers(raw_tables(spark, base)["sellers"])


def clean_products(spark, base):
    return cleaning.clean_products(raw_tables(spark, base)["products"])


def clean_categories(spark, base):
    return cleaning.clean_categories(raw_tables(spark, base)["categories"])


def clean_geolocation(spark, base):
    return cleaning.clean_geolocation(raw_tables(spark, base)["geolocation"])


def clean_orders(spark, base):
    return clean(spark, base)["orders"]


def clean_order_items(spark, base):
    return clean(spark, base)["order_items"]


def clean_payments(spark, base):
    return clean(spark, base)["payments"]


def clean_reviews(spark, base):
    return clean(spark, base)["reviews"]


# ---- star schema -------------------------------------------------------------

def dim_zip_codes(spark, base):
    return model.dim_zip_codes(clean_geolocation(spark, base))


def dim_time(spark, base):
    return model.dim_time(clean_orders(spark, base))


def dim_customer(spark, base):
    return model.dim_customer(clean_customers(spark, base))


def dim_product(spark, base):
    raw = raw_tables(spark, base)
    return model.dim_product(cleaning.clean_products(raw["products"]), cleaning.clean_categories(raw["categories"]))


def dim_seller(spark, base):
    return model.dim_seller(clean_sellers(spark, base))


def dim_order(spark, base):
    return model.dim_order(clean_orders(spark, base))


def dim_payment(spark, base):
    return model.dim_payment(clean_payments(spark, base))


def fact_order_items(spark, base):
    c = clean(spark, base)
    return model.fact_order_items(c["order_items"], c["orders"])


# ---- dashboard metrics -------------------------------------------------------

def total_revenue(spark, base, start=None, end=None):
    return metrics.total_revenue(fact_order_items(spark, base), start, end)


def total_orders(spark, base, start=None, end=None):
    return metrics.total_orders(fact_order_items(spark, base), start, end)


def average_ticket(spark, base, start=None, end=None):
    return metrics.average_ticket(fact_order_items(spark, base), start, end)


def items_sold(spark, base, start=None, end=None):
    return metrics.items_sold(fact_order_items(spark, base), start, end)


def average_freight_per_order(spark, base, start=None, end=None):
    return metrics.average_freight_per_order(fact_order_items(spark, base), start, end)


def kpi_summary(spark, base, start=None, end=None):
    return metrics.kpi_summary(fact_order_items(spark, base), start, end)


def revenue_by_category(spark, base, start=None, end=None, category=None):
    s = star(spark, base)
    return metrics.revenue_by_category(s["fact_order_items"], s["dim_product"], start, end, category)


def top_categories(spark, base, start=None, end=None):
    s = star(spark, base)
    return metrics.top_categories(s["fact_order_items"], s["dim_product"], start, end)


def monthly_revenue(spark, base, start=None, end=None):
    return metrics.monthly_revenue(fact_order_items(spark, base), start, end)


def monthly_orders(spark, base, start=None, end=None):
    return metrics.monthly_orders(fact_order_items(spark, base), start, end)


def monthly_freight(spark, base, start=None, end=None):
    return metrics.monthly_freight(fact_order_items(spark, base), start, end)


def order_status_share(spark, base, start=None, end=None):
    return metrics.order_status_share(fact_order_items(spark, base), start, end)


def revenue_by_payment_type(spark, base, start=None, end=None):
    s = star(spark, base)
    return metrics.revenue_by_payment_type(s["fact_order_items"], s["dim_payment"], start, end)


def freight_by_state(spark, base, start=None, end=None):
    s = star(spark, base)
    return metrics.freight_by_state(s["fact_order_items"], s["dim_customer"], start, end)


def state_summary(spark, base, start=None, end=None):
    s = star(spark, base)
    return metrics.state_summary(s["fact_order_items"], s["dim_customer"], start, end)


# ---- approximate metrics -----------------------------------------------------

def approx_customers_by_state(spark, base):
    s = star(spark, base)
    return approx.approx_customers_by_state(s["fact_order_items"], s["dim_customer"])


def approx_price_quartiles(spark, base):
    s = star(spark, base)
    return approx.approx_price_quartiles(s["fact_order_items"], s["dim_product"])


# ---- integrity -----------------------------------------------------------------

# These jobs take ``stored``, a folder written by ``clean_all``, to check its tables.
# Without it they clean the raw extracts first, and leave only their result.

def _checked(spark, base, job, tables=schemas.TABLE_ORDER, stored=None) -> DataFrame:
    with clean_run(spark, base, tables, stored) as tables:
        path = run_dir(spark, "check")
        found = job(tables)
        found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def check_not_null(spark, base, stored=None):
    return _checked(spark, base, integrity.check_not_null, stored=stored)


def check_primary_keys(spark, base, stored=None):
    return _checked(spark, base, integrity.check_primary_keys, tuple(schemas.PRIMARY_KEYS), stored)


def check_foreign_keys(spark, base, stored=None):
    return _checked(spark, base, integrity.check_foreign_keys, tuple(schemas.PRIMARY_KEYS), stored)


def integrity_report(spark, base, stored=None):
    return _checked(spark, base, integrity.integrity_report, stored=stored)


# ---- raw profiles --------------------------------------------------------------

def ingest_raw_catalog(spark, base):
    from marketlake.sources.raw import ingest_raw_catalog as ingest
    return ingest(spark, base)


def _profile(name, spark, base, *tables):
    raw = raw_tables(spark, base)
    args = [raw[t] for t in tables] if tables else [raw]
    return getattr(profiling, name)(*args)


def profile_schema(spark, base):
    return _profile("profile_schema", spark, base)


def profile_summary(spark, base):
    return _profile("profile_summary", spark, base)


def duplicate_rows(spark, base):
    return _profile("duplicate_rows", spark, base)


def duplicate_keys(spark, base):
    return _profile("duplicate_keys", spark, base)


def null_counts(spark, base):
    return _profile("null_counts", spark, base)


def incomplete_rows(spark, base):
    return _profile("incomplete_rows", spark, base)


def sequence_violations(spark, base):
    return _profile("sequence_violations", spark, base, "orders")


def rule_violations(spark, base):
    return _profile("rule_violations", spark, base)


def coordinate_violations(spark, base):
    return _profile("coordinate_violations", spark, base, "geolocation")


def value_distribution(spark, base):
    return _profile("value_distribution", spark, base)


def top_seller_states(spark, base):
    return _profile("top_seller_states", spark, base, "sellers")


def top_catalog_categories(spark, base):
    return _profile("top_catalog_categories", spark, base, "products", "categories")


def geo_density(spark, base):
    return _profile("geo_density", spark, base, "geolocation")


def translation_coverage(spark, base):
    return _profile("translation_coverage", spark, base, "products", "categories")


def monthly_order_counts(spark, base):
    return _profile("monthly_order_counts", spark, base, "orders")


def seller_locations(spark, base):
    return _profile("seller_locations", spark, base, "sellers", "geolocation")


def profile_raw_catalog(spark, base):
    """All raw profiles as one long report: (report, table_name, item, measure, value).

    Every report's numbers are turned into text measures so that they fit one
    table; the individual reports keep their own typed columns. Counts that need
    single rows only come from one pass over each table.
    """
    raw = raw_tables(spark, base)
    reports = {
        "summary": (profiling.profile_summary(raw), "table_name", "column_name"),
        "duplicate_rows": (profiling.duplicate_rows(raw), "table_name", None),
        "duplicate_keys": (profiling.duplicate_keys(raw), "table_name", None),
        "value_distribution": (profiling.value_distribution(raw), "column_name", "value"),
        "top_seller_states": (profiling.top_seller_states(raw["sellers"]), None, "seller_state"),
        "top_catalog_categories": (profiling.top_catalog_categories(raw["products"], raw["categories"]),
                                   None, "category"),
        "translation_coverage": (profiling.translation_coverage(raw["products"], raw["categories"]),
                                 None, "category"),
        "monthly_order_counts": (profiling.monthly_order_counts(raw["orders"]), None, "month_end"),
        "geo_density": (profiling.geo_density(raw["geolocation"]).withColumn(
            "cell", F.concat_ws(",", "lat_cell", "lng_cell")), None, "cell"),
    }
    reports["seller_density"] = (profiling.seller_density(raw["sellers"], raw["geolocation"]).withColumn(
        "cell", F.concat_ws(",", "lat_cell", "lng_cell")), None, "cell")
    parts = [profiling.row_counters(raw)]
    for name, (df, table_col, item_col) in reports.items():
        measures = [c for c in df.columns if c not in (table_col, item_col)]
        if not measures:
            measures = ["present"]
            df = df.withColumn("present", F.lit(True))
        body = ", ".join(f"'{m}', CAST(`{m}` AS STRING)" for m in measures)
        table_sql = f"CAST(`{table_col}` AS STRING)" if table_col else "CAST(NULL AS STRING)"
        item_sql = f"CAST(`{item_col}` AS STRING)" if item_col else "CAST(NULL AS STRING)"
        parts.append(df.selectExpr(f"'{name}' AS report", f"{table_sql} AS table_name", f"{item_sql} AS item",
                                   f"stack({len(measures)}, {body}) AS (measure, value)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- warehouse jobs --------------------------------------------------------------

def stored_clean(spark, base, tables=schemas.TABLE_ORDER) -> dict:
    """Clean tables, written once under the shared folder and read back.

    Jobs that read many clean tables use this instead of the lazy plans, so
    every cleaner runs exactly once and the lineage is cut at the written
    tables. Only the given tables and the parents of their cleaners are written.
    Each call writes a new folder, so concurrent jobs never read tables that
    another job is replacing.
    """
    folder = run_dir(spark, "clean-run")
    warehouse.clean_all(spark, base, folder, tables=tables)
    return warehouse.read_clean_tables(spark, folder, tables)


@contextmanager
def clean_run(spark, base, tables=schemas.TABLE_ORDER, stored=None):
    """Clean tables for one job, which must be finished when the block ends: then they are removed again.

    With ``stored``, a folder written by ``clean_all``, its tables are used and stay.
    """
    if stored is not None:
        yield warehouse.read_clean_tables(spark, stored, tables)
        return
    folder = run_dir(spark, "clean-run")
    try:
        warehouse.clean_all(spark, base, folder, tables=tables)
        yield warehouse.read_clean_tables(spark, folder, tables)
    finally:
        remove_run_dir(spark, folder)


def clean_all(spark, base):
    """Write the nine clean tables under the shared folder; (table_name, rows)."""
    return warehouse.clean_all(spark, base, stable_dir(spark, "clean", base))


def cleaning_audit(spark, base, stored=None):
    return _checked(spark, base, lambda clean: warehouse.cleaning_audit(raw_tables(spark, base), clean), stored=stored)


def export_clean_csv(spark, base):
    with clean_run(spark, base) as clean:
        return warehouse.export_clean_csv(spark, clean, stable_dir(spark, "export", base))


def refresh_clean_tables(spark, base):
    export = stable_dir(spark, "export", base)
    with clean_run(spark, base) as clean:
        warehouse.export_clean_csv(spark, clean, export)
    return warehouse.refresh_clean_tables(spark, export, stable_dir(spark, "published", base))


def publish_warehouse(spark, base):
    """Publish all rows that keep the rules, set the others aside and store the star schema."""
    with clean_run(spark, base) as clean:
        return warehouse.publish_warehouse(spark, clean, stable_dir(spark, "warehouse", base))


def build_star_schema(spark, base):
    return warehouse.build_star_schema(spark, stored_clean(spark, base, tuple(t for t in schemas.TABLE_ORDER if t != "reviews")))


def nightly_refresh(spark, base):
    return warehouse.nightly_refresh(spark, base, stable_dir(spark, "nightly", base))


# ---- streams -----------------------------------------------------------------------

# Every batch is joined with all parent tables. With few files in a batch, that work grows with the square of the export.
FILES_PER_BATCH = 10_000


def stream_clean_orders(spark, base):
    """Clean the raw orders as a file stream over the extract itself, then read the clean table."""
    work = run_dir(spark, "stream-orders")
    with clean_run(spark, base, ("customers",)) as clean:
        order_stream.stream_clean_orders(spark, f"{raw_path(base, 'orders')}*", clean["customers"], f"{work}/orders", f"{work}/checkpoint",
                                         files_per_batch=FILES_PER_BATCH).awaitTermination()
    return order_stream.read_clean_orders(spark, f"{work}/orders")


def stream_monthly_revenue(spark, base):
    """Monthly revenue from the raw items as a file stream over the extract itself."""
    work = run_dir(spark, "stream-revenue")
    with clean_run(spark, base, ("orders", "products", "sellers")) as clean:
        revenue_stream.stream_monthly_revenue(spark, f"{raw_path(base, 'order_items')}*", clean["orders"], clean["products"], clean["sellers"],
                                              f"{work}/revenue", f"{work}/checkpoint", files_per_batch=FILES_PER_BATCH).awaitTermination()
    return revenue_stream.current_monthly_revenue(spark, f"{work}/revenue")


# ---- further analyses ----------------------------------------------------------------

def seller_performance(spark, base, start=None, end=None):
    s = star(spark, base)
    return insights.seller_performance(s["fact_order_items"], s["dim_seller"], s["dim_order"], start, end)


def delivery_times(spark, base):
    c = clean(spark, base)
    return insights.delivery_times(c["orders"], c["customers"])


def review_scores(spark, base):
    s = star(spark, base)
    return insights.review_scores(clean(spark, base)["reviews"], s["fact_order_items"], s["dim_product"])


def repeat_customers(spark, base):
    return insights.repeat_customers(clean(spark, base)["customers"], star(spark, base)["fact_order_items"])


def payment_reconciliation(spark, base):
    return insights.payment_reconciliation(star(spark, base)["fact_order_items"], clean(spark, base)["payments"])


def cohort_retention(spark, base):
    return insights.cohort_retention(star(spark, base)["fact_order_items"], clean(spark, base)["customers"])


def shipping_lanes(spark, base):
    s = star(spark, base)
    return insights.shipping_lanes(s["fact_order_items"], s["dim_seller"], s["dim_customer"], s["dim_zip_codes"])


def offending_rows(spark, base):
    return profiling.offending_rows(raw_tables(spark, base))


def basket_pairs(spark, base):
    s = star(spark, base)
    return insights.basket_pairs(s["fact_order_items"], s["dim_product"])


def seller_rank_changes(spark, base, start=None, end=None):
    return insights.seller_rank_changes(fact_order_items(spark, base), start, end)


def installment_mix(spark, base, band_edges=(50, 100, 200, 500)):
    c = clean(spark, base)
    return insights.installment_mix(c["payments"], c["orders"], star(spark, base)["fact_order_items"], band_edges)


def price_outliers(spark, base, factor=1.5):
    s = star(spark, base)
    return insights.price_outliers(s["fact_order_items"], s["dim_product"], factor)


def stored_distinct_counts(spark, base):
    """Distinct buyers per date, read from daily summaries that are stored first."""
    path = run_dir(spark, "daily-buyers")
    buyers.store_daily_buyers(fact_order_items(spark, base), clean_customers(spark, base), path)
    return buyers.buyers_by_date(spark, path)


def key_discovery(spark, base):
    return discovery.key_discovery(raw_tables(spark, base))


def inclusion_discovery(spark, base):
    return discovery.inclusion_discovery(raw_tables(spark, base))


def city_spelling_repair(spark, base, max_distance=2):
    """Customer and seller cities with the usual spelling in their state."""
    customers, sellers = clean_customers(spark, base), clean_sellers(spark, base)
    people = customers.select(F.col("customer_city").alias("city"), F.col("customer_state").alias("state")).union(sellers.select("seller_city", "seller_state"))
    return geography.city_spelling_repair(people, dim_zip_codes(spark, base), max_distance)


def nearest_sellers(spark, base, k=5):
    return geography.nearest_sellers(clean_customers(spark, base), clean_sellers(spark, base), dim_zip_codes(spark, base), k)


def review_phrases(spark, base):
    return insights.review_phrases(clean_reviews(spark, base))


def delivery_forecast(spark, base, cutoff="2018-05-01 00:00:00"):
    """Delivery days predicted for orders bought from ``cutoff`` on, learned from those delivered before it."""
    path = run_dir(spark, "delivery-forecast")
    with clean_run(spark, base, ("customers", "sellers", "orders", "order_items")) as clean:
        known = forecast.known_at_purchase(clean["orders"], clean["order_items"], clean["customers"], clean["sellers"])
        known.write.parquet(f"{path}/orders")
    known = spark.read.parquet(f"{path}/orders")
    forecast.learn_delivery_times(known, cutoff, f"{path}/model")
    return forecast.predict_delivery_times(known.where(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp_ntz")), f"{path}/model")
