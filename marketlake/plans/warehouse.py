"""Warehouse jobs: write the clean tables, audit them, export, reload and publish.

Folders are arguments; nothing here names a fixed location. Writes replace
earlier output, and every job is deterministic, so a rerun after a stop
produces the same tables.

Publication of the nine checked tables is all-or-nothing without a table
format that offers transactions: each publication writes a new version
folder, and only after all nine tables are complete is one row appended to a
publication log. Readers take the newest logged version, so a stopped or
rejected publication leaves the earlier tables in place.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans import cleaning, integrity, metrics, model
from marketlake.session import remove_run_dir
from marketlake.operators.rows import drop_empty_rows, drop_exact_copies
from marketlake.sources.raw import read_if_stored, read_raw_catalog


# Most of the stored text is ids in hexadecimal digits, which Spark's default codec does not make smaller.
PARQUET_OPTIONS = {"compression": "zstd"}


def _write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options) -> int:
    """Write ``df`` (replacing ``path``) and return the number of rows written."""
    obs = Observation()
    options = {**PARQUET_OPTIONS, **options} if fmt == "parquet" else options
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**options).format(fmt).save(path)
    return int(obs.get["rows"])


def _report(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Tables whose cleaning depends only on tables of earlier groups; the tables
# of one group are written concurrently.
CLEANING_GROUPS = (("customers", "products", "sellers", "categories", "geolocation"),
                   ("orders",),
                   ("order_items", "payments", "reviews"))


# The clean tables that each table's cleaner reads.
CLEANING_PARENTS = {"orders": ("customers",), "order_items": ("orders", "products", "sellers", "customers"),
                    "payments": ("orders", "customers"), "reviews": ("orders", "customers")}


def clean_all(spark: SparkSession, raw_base: str, out_base: str, fmt: str | None = None, tables=schemas.TABLE_ORDER) -> DataFrame:
    """Clean the nine raw extracts, parents first, and write the clean tables.

    With ``tables``, only these and the parents that their cleaners read are written.

    Each parent is written and read back before its children are cleaned, so
    children are filtered against the stored parent (the lineage is cut at
    each table and nothing is recomputed). Independent tables are submitted
    as concurrent Spark jobs. Returns (table_name, rows).
    """
    wanted = {t for table in tables for t in (table, *CLEANING_PARENTS.get(table, ()))}
    raw = read_raw_catalog(spark, raw_base, fmt, tables=[t for t in schemas.TABLE_ORDER if t in wanted])
    stored, counts = {}, {}
    cleaners = {
        "customers": lambda: cleaning.clean_customers(raw["customers"]),
        "products": lambda: cleaning.clean_products(raw["products"]),
        "sellers": lambda: cleaning.clean_sellers(raw["sellers"]),
        "categories": lambda: cleaning.clean_categories(raw["categories"]),
        "geolocation": lambda: cleaning.clean_geolocation(raw["geolocation"]),
        "orders": lambda: cleaning.clean_orders(raw["orders"], stored["customers"]),
        "order_items": lambda: cleaning.clean_order_items(raw["order_items"], stored["orders"],
                                                          stored["products"], stored["sellers"]),
        "payments": lambda: cleaning.clean_payments(raw["payments"], stored["orders"]),
        "reviews": lambda: cleaning.clean_reviews(raw["reviews"], stored["orders"]),
    }

    def write(table):
        path = f"{out_base.rstrip('/')}/{table}"
        return table, path, _write_counted(cleaners[table](), path)

    with ThreadPoolExecutor(max_workers=len(max(CLEANING_GROUPS, key=len))) as pool:
        for group in CLEANING_GROUPS:
            for table, path, rows in pool.map(write, [t for t in group if t in wanted]):
                counts[table] = rows
                stored[table] = spark.read.schema(schemas.CLEAN_SCHEMAS[table]).parquet(path)
    return _report(spark, [(t, counts[t]) for t in schemas.TABLE_ORDER if t in counts], "table_name string, rows long")


def read_clean_tables(spark: SparkSession, base: str, tables=schemas.TABLE_ORDER) -> dict:
    """The clean tables written by ``clean_all`` under ``base``."""
    return {t: spark.read.schema(schemas.CLEAN_SCHEMAS[t]).parquet(f"{base.rstrip('/')}/{t}") for t in tables}


def _with_parent_flag(df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, column, "left")


def cleaning_audit(raw: dict, clean: dict) -> DataFrame:
    """Rows in, rows out and orphans removed per foreign key, per table.

    Orphans are counted among rows that survive the empty-row, exact-copy and
    null-key steps; a row missing several parents is charged to the first of
    order_id, product_id, seller_id.
    """
    parts = []
    for table in schemas.TABLE_ORDER:
        parts.append(raw[table].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit("rows_in").alias("measure"), "rows"))
        parts.append(clean[table].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit("rows_out").alias("measure"), "rows"))

    def survivors(table):
        cols = list(schemas.raw_columns(table))
        return drop_exact_copies(drop_empty_rows(raw[table], cols), cols)

    def orphan_counts(table, df, checks):
        found = []
        for column, parent in checks:
            flag = f"_ok_{column}"
            df = _with_parent_flag(df, column, clean[parent], column, flag)
            found.append((column, F.col(flag).isNull()))
        measures, earlier_ok = [], F.lit(True)
        for column, missing in found:
            measures.append(F.count_if(earlier_ok & missing).alias(f"orphans_{column}"))
            earlier_ok = earlier_ok & ~missing
        agg = df.agg(*measures)
        names = [f"orphans_{c}" for c, _ in found]
        body = ", ".join(f"'{n}', `{n}`" for n in names)
        return agg.selectExpr(f"'{table}' AS table_name", f"stack({len(names)}, {body}) AS (measure, rows)")

    orders = cleaning.prepare_orders(survivors("orders"))
    parts.append(orphan_counts("orders", orders, [("customer_id", "customers")]))
    items = cleaning.prepare_order_items(survivors("order_items"))
    parts.append(orphan_counts("order_items", items, [("order_id", "orders"), ("product_id", "products"),
                                                      ("seller_id", "sellers")]))
    for table in ("payments", "reviews"):
        df = survivors(table).withColumn("order_id", cleaning.normalize_text("order_id"))
        required = ["order_id"] if table == "payments" else ["order_id", "review_id"]
        if table == "reviews":
            df = df.withColumn("review_id", cleaning.normalize_text("review_id"))
        df = df.dropna(subset=required)
        parts.append(orphan_counts(table, df, [("order_id", "orders")]))
    return reduce(DataFrame.unionByName, parts).select("table_name", "measure", F.col("rows").cast("long"))


CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "", "emptyValue": '""',
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Clean tables with a column that keeps its raw text, which may hold line breaks.
# Their files cannot be split for reading; all other text has single spaces only.
LINE_BREAK_TABLES = ("customers",)


def export_clean_csv(spark: SparkSession, clean: dict, out_base: str, compression: str = "none") -> DataFrame:
    """Write each clean table as a header CSV folder, replacing earlier exports.

    Nulls are empty fields, timestamps are written to the second, values with
    commas, quotes or line breaks are quoted with doubled quotes. Returns
    (table_name, rows_written).
    """
    counts = []
    for table in schemas.TABLE_ORDER:
        path = f"{out_base.rstrip('/')}/{table}"
        counts.append((table, _write_counted(clean[table], path, "csv", compression=compression, **CSV_OPTIONS)))
    return _report(spark, counts, "table_name string, rows_written long")


def load_typed_csv(spark: SparkSession, base: str) -> dict:
    """Load exported CSV folders by column position into the typed clean schemas.

    A malformed value fails the load (FAILFAST). Columns are taken by
    position, so a header spelling such as ``*_lenght`` loads as ``*_length``.
    """
    out = {}
    for table in schemas.TABLE_ORDER:
        out[table] = (spark.read.schema(schemas.CLEAN_SCHEMAS[table])
                      .options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema="true", multiLine=table in LINE_BREAK_TABLES)
                      .csv(f"{base.rstrip('/')}/{table}"))
    return out


PUBLICATION_LOG = "_publications"


def published_version(spark: SparkSession, published_base: str):
    """Folder of the newest complete publication under ``published_base``, or None."""
    log = read_if_stored(spark, f"{published_base.rstrip('/')}/{PUBLICATION_LOG}")
    newest = log.orderBy(F.col("published_at").desc()).limit(1).collect() if log else []
    return newest[0]["folder"] if newest else None


def _new_version(published_base: str) -> str:
    return f"{published_base.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _log_publication(spark: SparkSession, published_base: str, folder: str) -> None:
    """Makes a complete version folder the current one."""
    (spark.createDataFrame([(folder, int(time.time() * 1000))], "folder string, published_at long").coalesce(1)
     .write.mode("append").parquet(f"{published_base.rstrip('/')}/{PUBLICATION_LOG}"))


def read_published(spark: SparkSession, published_base: str) -> dict | None:
    folder = published_version(spark, published_base)
    return None if folder is None else read_clean_tables(spark, folder)


def refresh_clean_tables(spark: SparkSession, export_base: str, published_base: str) -> DataFrame:
    """Load the CSV exports, check every rule, and publish all nine tables or none.

    Returns (table_name, rows, violations). The files are parsed once, into a new
    version folder, whose tables are then checked. The folder is published (one
    log row) only when every table has 0 violating rows; otherwise it is removed
    and the earlier publication stays current.
    """
    folder = _new_version(published_base)
    for table, df in load_typed_csv(spark, export_base).items():
        df.write.options(**PARQUET_OPTIONS).parquet(f"{folder}/{table}")
    report = integrity.violations_per_table(read_clean_tables(spark, folder)).collect()
    if all(r.violations == 0 for r in report):
        _log_publication(spark, published_base, folder)
    else:
        remove_run_dir(spark, folder)
    return _report(spark, [(r.table_name, r.rows, r.violations) for r in report], "table_name string, rows long, violations long")


def build_star_schema(spark: SparkSession, clean: dict, register: bool = True) -> DataFrame:
    """Build the eight star-schema objects and publish each as a SQL view.

    Returns (object_name, rows); republishing replaces earlier definitions.
    """
    objects = model.star_schema(clean)
    parts = []
    for name in objects:
        df = objects[name]
        if register:
            df.createOrReplaceTempView(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("object_name"), "rows"))
    return reduce(DataFrame.unionByName, parts)


# Parents first, so that a child sees which parents were published.
PUBLISHING_ORDER = ("customers", "sellers", "categories", "products", "orders", "order_items", "payments", "reviews", "geolocation")
# A reference that is emptied instead of setting its row aside when the parent is missing.
OPTIONAL_REFERENCES = (("products", "product_category_name"),)
STAR_SCHEMA = "analytics"


def offending_values(df: DataFrame, table: str, published: dict) -> dict:
    """The key values that repeat, and the references without a published parent, each under the columns that hold them.

    Only these columns are shuffled, not the rows.
    """
    found = {}
    keys = schemas.PRIMARY_KEYS.get(table)
    if keys:
        found["primary_key", tuple(keys)] = df.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").select(*keys)
    for child, column, parent, parent_column in schemas.FOREIGN_KEYS:
        if child == table:
            known = published[parent].select(F.col(parent_column).alias(column))
            found[f"foreign_key:{column}", (column,)] = df.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
    return found


def broken_rules(df: DataFrame, table: str, offending: dict) -> DataFrame:
    """The rows with broken_rules, the declared rules that each breaks given the ``offending_values``, and ``changed``."""
    broken = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in schemas.REQUIRED_COLUMNS[table]]
    columns, changed = df.columns, F.lit(False)
    for (rule, held_by), values in offending.items():
        df = df.join(values.withColumn(f"_{rule}", F.lit(True)), list(held_by), "left")
        breaks = F.col(f"`_{rule}`").isNotNull()
        if rule == "primary_key":
            breaks |= reduce(lambda a, b: a | b, [F.col(k).isNull() for k in held_by])
        if (table, held_by[0]) in OPTIONAL_REFERENCES and rule != "primary_key":
            changed = breaks
        else:
            broken.append(F.when(breaks, F.lit(rule)))
    return df.select(*columns, F.array_compact(F.array(*broken)).alias("broken_rules"), changed.alias("changed"))


def publish_warehouse(spark: SparkSession, clean: dict, published_base: str) -> DataFrame:
    """Publish the clean tables although some rows break a rule, and store the star schema.

    Rows that break a declared rule are set aside in ``<version>/quarantine/<table>`` with the rules' names, and so are
    the children of removed parents. A product whose category is not published stays, without category; the version's
    ``removed_categories`` keeps what it had. The nine tables become current together, when all are complete, so a
    stopped run changes nothing. Returns (object_name, rows_published, rows_quarantined, rows_changed).
    """
    folder = _new_version(published_base)
    published, report = {}, []
    for table in PUBLISHING_ORDER:
        offending = {}
        for (rule, held_by), values in offending_values(clean[table], table, published).items():
            path = f"{folder}/offending/{table}/{'-'.join(held_by)}"
            values.write.parquet(path)  # their stored size tells Spark how to join them
            offending[rule, held_by] = spark.read.schema(values.schema).parquet(path)
        judged = broken_rules(clean[table], table, offending)
        kept, changed = judged.where(F.size("broken_rules") == 0), 0
        for child, column in OPTIONAL_REFERENCES:
            if child == table:
                changed = _write_counted(kept.where("changed").select(*schemas.PRIMARY_KEYS[table], column), f"{folder}/removed_categories")
                kept = kept.withColumn(column, F.when(~F.col("changed"), F.col(column)))
        n_kept = _write_counted(kept.select(*clean[table].columns), f"{folder}/{table}")
        aside = judged.where(F.size("broken_rules") > 0).select(*clean[table].columns, "broken_rules")
        report.append((table, n_kept, _write_counted(aside, f"{folder}/quarantine/{table}"), changed))
        published[table] = read_clean_tables(spark, folder, (table,))[table]
    for name, df in model.star_schema(published).items():
        report.append((name, _write_counted(df, f"{folder}/{STAR_SCHEMA}/{name}"), None, None))
    _log_publication(spark, published_base, folder)
    open_star_schema(spark, published_base)
    return _report(spark, report, "object_name string, rows_published long, rows_quarantined long, rows_changed long")


def open_star_schema(spark: SparkSession, published_base: str) -> None:
    """Makes the published star schema available as tables of the SQL schema ``analytics``, in any later session too."""
    folder = published_version(spark, published_base)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {STAR_SCHEMA}")
    for name in STAR_OBJECTS:
        spark.sql(f"DROP TABLE IF EXISTS {STAR_SCHEMA}.{name}")  # the definition only: the files lie outside the schema
        spark.catalog.createTable(f"{STAR_SCHEMA}.{name}", f"{folder}/{STAR_SCHEMA}/{name}", "parquet")


STAR_OBJECTS = ("dim_zip_codes", "dim_time", "dim_customer", "dim_product", "dim_seller", "dim_order", "dim_payment", "fact_order_items")

METRICS = ("total_revenue", "total_orders", "average_ticket", "items_sold", "average_freight_per_order",
           "revenue_by_category", "monthly_revenue", "monthly_orders", "monthly_freight", "order_status_share",
           "top_categories", "revenue_by_payment_type", "freight_by_state", "state_summary")


def dashboard_metrics(star: dict, start=None, end=None) -> dict:
    """All fourteen dashboard metrics over a star schema."""
    fact = star["fact_order_items"]
    out = {name: getattr(metrics, name)(fact, start, end) for name in METRICS[:5]}
    out["revenue_by_category"] = metrics.revenue_by_category(fact, star["dim_product"], start, end)
    for name in ("monthly_revenue", "monthly_orders", "monthly_freight", "order_status_share"):
        out[name] = getattr(metrics, name)(fact, start, end)
    out["top_categories"] = metrics.top_categories(fact, star["dim_product"], start, end)
    out["revenue_by_payment_type"] = metrics.revenue_by_payment_type(fact, star["dim_payment"], start, end)
    out["freight_by_state"] = metrics.freight_by_state(fact, star["dim_customer"], start, end)
    out["state_summary"] = metrics.state_summary(fact, star["dim_customer"], start, end)
    return out


def nightly_refresh(spark: SparkSession, raw_base: str, work_base: str) -> DataFrame:
    """End to end: clean, export, checked publish, star schema, all fourteen metrics.

    Rows that break a rule are set aside, everything else is published, and the
    star schema and metrics are computed from the published tables alone. Every
    step's output is written under ``work_base``. Returns (step, object_name, rows).
    """
    work = work_base.rstrip("/")
    rows = []
    cleaned = clean_all(spark, raw_base, f"{work}/clean").collect()
    rows += [("clean", r.table_name, r.rows) for r in cleaned]
    exported = export_clean_csv(spark, read_clean_tables(spark, f"{work}/clean"), f"{work}/export", "gzip").collect()
    rows += [("export", r.table_name, r.rows_written) for r in exported]
    for r in publish_warehouse(spark, load_typed_csv(spark, f"{work}/export"), f"{work}/published").collect():
        rows.append(("star" if r.object_name in STAR_OBJECTS else "published", r.object_name, r.rows_published))
        if r.rows_quarantined is not None:
            rows.append(("violations", r.object_name, r.rows_quarantined))
    folder = published_version(spark, f"{work}/published")
    stored = {name: spark.read.parquet(f"{folder}/{STAR_SCHEMA}/{name}") for name in STAR_OBJECTS}
    for name, df in dashboard_metrics(stored).items():
        rows.append(("metric", name, _write_counted(df.coalesce(1), f"{work}/metrics/{name}")))
    return _report(spark, rows, "step string, object_name string, rows long")
