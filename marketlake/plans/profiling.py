"""Profiles of the raw extracts: schema, summaries, copies, nulls, rules, distributions.

Every report takes the raw tables as read by ``marketlake.sources.raw`` (text
columns, read-null tokens as null, ``noise_flag`` included) and returns one
DataFrame. Per-table counters are fused into a single aggregation per table,
and the per-table results are unioned, so a report over nine tables is one
Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import rules, schemas
from marketlake.functions.numbers import parse_number
from marketlake.functions.timestamps import parse_timestamp
from marketlake.operators.quantiles import exact_quantiles


def _union(parts):
    return reduce(DataFrame.unionByName, parts)


def _columns(table):
    return list(schemas.raw_columns(table))


def _stack(df: DataFrame, names, key_sql, value_alias: str, label_alias: str = "column_name"):
    """Unpivot ``names`` of ``df`` into (label, value) rows, keeping the ``key_sql`` items."""
    body = ", ".join(f"'{n}', `{n}`" for n in names)
    keys = [key_sql] if isinstance(key_sql, str) else list(key_sql)
    return df.selectExpr(*keys, f"stack({len(names)}, {body}) AS ({label_alias}, {value_alias})")


def _tables(raw: dict):
    return [t for t in schemas.TABLE_ORDER if t in raw]


def profile_schema(raw: dict) -> DataFrame:
    """Per raw table and column: declared type, rows and non-null count."""
    parts = []
    for table in _tables(raw):
        cols = _columns(table)
        counts = raw[table].agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in cols])
        parts.append(_stack(counts.withColumn("_name", F.lit(schemas.raw_name(table))), cols,
                            ["_name AS table_name", "_rows AS rows"], "non_null")
                     .select("table_name", "column_name", F.lit("string").alias("data_type"),
                             "rows", F.col("non_null").cast("long")))
    return _union(parts)


def _long_values(raw: dict) -> DataFrame:
    """(table_name, column_name, value) for every non-null raw cell."""
    parts = []
    for table in _tables(raw):
        df = raw[table].withColumn("_name", F.lit(schemas.raw_name(table)))
        parts.append(_stack(df, _columns(table), "_name AS table_name", "value"))
    return _union(parts).filter(F.col("value").isNotNull())


def profile_summary(raw: dict) -> DataFrame:
    """Per raw column: count, distinct, top value and frequency; numeric statistics.

    Text statistics come from value counts (combined map-side); numeric ones
    from the values that parse as plain decimal numbers, with exact quartiles.
    """
    values = _long_values(raw)
    counts = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    text = counts.groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("value").alias("v"))).alias("_top"))
    text = text.select("table_name", "column_name", F.col("count").cast("long"), F.col("distinct").cast("long"),
                       F.col("_top.v").alias("top"), (-F.col("_top.n")).cast("long").alias("freq"))
    numeric_cols = [(schemas.raw_name(t), c) for t in _tables(raw) for c in schemas.RAW_NUMERIC_COLUMNS[t]]
    is_numeric = reduce(lambda a, b: a | b, [(F.col("table_name") == t) & (F.col("column_name") == c)
                                             for t, c in numeric_cols])
    numbers = (counts.filter(is_numeric)
               .select("table_name", "column_name", parse_number("value").alias("x"), "_n")
               .filter(F.col("x").isNotNull()))
    n, sx = F.sum("_n"), F.sum(F.col("x") * F.col("_n"))
    mean = sx / n
    # Sample variance from weighted sums of deviations around the mean (two
    # passes over the value counts keep it numerically stable).
    moments = numbers.groupBy("table_name", "column_name").agg(
        n.alias("num_count"), mean.alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"))
    # One row per declared numeric column, so this side is small whatever the data.
    spread = (numbers.join(F.broadcast(moments.select("table_name", "column_name", "mean", "num_count")),
                           ["table_name", "column_name"])
              .groupBy("table_name", "column_name")
              .agg(F.sum(F.col("_n") * (F.col("x") - F.col("mean")) ** 2).alias("_ss"),
                   F.first("num_count").alias("_cnt")))
    spread = spread.select("table_name", "column_name",
                           F.when(F.col("_cnt") >= 2, F.sqrt(F.col("_ss") / (F.col("_cnt") - 1))).alias("std"))
    quartiles = exact_quantiles(numbers, ["table_name", "column_name"], "x", weight="_n")
    stats = (moments.join(spread, ["table_name", "column_name"], "left")
             .join(quartiles, ["table_name", "column_name"], "left")
             .select("table_name", "column_name", F.col("num_count").cast("long"), "mean", "std", "min",
                     F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max"))
    all_cols = _union([raw[t].sparkSession.createDataFrame(
        [(schemas.raw_name(t), c) for c in _columns(t)], "table_name string, column_name string")
        for t in _tables(raw)])
    out = all_cols.join(text, ["table_name", "column_name"], "left").join(stats, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name",
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
                      "top", "freq", F.when(is_numeric, F.coalesce("num_count", F.lit(0))).alias("num_count"), "mean", "std", "min", "p25", "p50", "p75", "max")


def duplicate_rows(raw: dict) -> DataFrame:
    """Per raw table: rows, distinct rows and surplus exact copies."""
    parts = []
    for table in _tables(raw):
        cols = _columns(table)
        groups = raw[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(schemas.raw_name(table)).alias("table_name"),
                             F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                             F.col("distinct_rows").cast("long"),
                             (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long")
                             .alias("surplus_copies")))
    return _union(parts)


def duplicate_keys(raw: dict) -> DataFrame:
    """Per raw table: distinct raw key values and surplus rows repeating a key."""
    parts = []
    for table in _tables(raw):
        keys = list(schemas.RAW_KEYS[table])
        groups = raw[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.count(F.lit(1)).alias("distinct_keys"), F.sum("_n").alias("_rows"))
                     .select(F.lit(schemas.raw_name(table)).alias("table_name"),
                             F.col("distinct_keys").cast("long"),
                             (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("distinct_keys")).cast("long")
                             .alias("surplus_rows")))
    return _union(parts)


def null_counts(raw: dict) -> DataFrame:
    """Nulls per raw column, for columns that have any."""
    parts = []
    for table in _tables(raw):
        cols = _columns(table)
        counts = raw[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(_stack(counts.withColumn("_name", F.lit(schemas.raw_name(table))), cols,
                            "_name AS table_name", "nulls"))
    return _union(parts).filter(F.col("nulls") > 0).select("table_name", "column_name",
                                                           F.col("nulls").cast("long"))


def incomplete_rows(raw: dict) -> DataFrame:
    """Per raw table: rows, and rows with at least one null column."""
    parts = []
    for table in _tables(raw):
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in _columns(table)])
        parts.append(raw[table].agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("incomplete_rows"))
                     .select(F.lit(schemas.raw_name(table)).alias("table_name"), "rows", "incomplete_rows"))
    return _union(parts)


def sequence_violations(orders: DataFrame) -> DataFrame:
    """Orders whose approval, carrier or delivery time precedes the step before it."""
    p, a = parse_timestamp("order_purchase_timestamp"), parse_timestamp("order_approved_at")
    c, d = parse_timestamp("order_delivered_carrier_date"), parse_timestamp("order_delivered_customer_date")
    return orders.agg(F.count_if(a < p).alias("approved_before_purchase"),
                      F.count_if(c < a).alias("carrier_before_approval"),
                      F.count_if(d < c).alias("delivery_before_carrier"))


def value_rules() -> dict:
    """The named value rules per raw table, as conditions that mark offenders. Unparsed values break none."""
    score = parse_number("review_score")
    return {
        "order_items": {"price_not_positive": parse_number("price") <= 0,
                        "freight_negative": parse_number("freight_value") < 0,
                        "freight_zero": parse_number("freight_value") == 0},
        "payments": {"payment_not_positive": parse_number("payment_value") <= 0,
                     "installments_not_positive": parse_number("payment_installments") <= 0},
        "products": {"weight_not_positive": parse_number("product_weight_g") <= 0,
                     "length_not_positive": parse_number("product_length_cm") <= 0,
                     "height_not_positive": parse_number("product_height_cm") <= 0,
                     "width_not_positive": parse_number("product_width_cm") <= 0},
        "reviews": {"score_out_of_range": (score < 1) | (score > 5)},
        "categories": {"english_name_null": F.col("product_category_name_english").isNull()},
    }


def rule_violations(raw: dict) -> DataFrame:
    """Raw rows breaking each named value rule."""
    parts = []
    for table, named in value_rules().items():
        counts = raw[table].agg(*[F.count_if(broken).alias(rule) for rule, broken in named.items()])
        parts.append(_stack(counts, list(named), "1 AS _k", "violations", "rule").select("rule", F.col("violations").cast("long")))
    return _union(parts)


def offending_rows(raw: dict) -> DataFrame:
    """Every raw row behind the counts of repeated rows, repeated keys and broken value rules.

    One row per (table_name, rule, record) with the number of raw rows that give the record. Equal rows are counted
    first, so that later steps move one row for each group of copies.
    """
    parts = []
    for table in _tables(raw):
        columns, keys = _columns(table), list(schemas.RAW_KEYS[table])
        record = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in columns]).alias("record")
        rows = raw[table].groupBy(*columns).agg(F.count("*").alias("n"))
        found = [rows.where("n > 1").select(F.lit("repeated_row").alias("rule"), record, "n")]
        repeated = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.sum("n").alias("_n")).where("_n > 1")
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        found.append(rows.join(repeated, same, "left_semi").select(F.lit("repeated_key").alias("rule"), record, "n"))
        named = value_rules().get(table)
        if named:
            broken = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in named.items()]))
            found.append(rows.select(F.explode(broken).alias("rule"), record, "n"))
        listed = _union(found).groupBy("rule", "record").agg(F.sum("n").alias("copies"))
        parts.append(listed.select(F.lit(schemas.raw_name(table)).alias("table_name"), "rule", "record", "copies"))
    return _union(parts)


def _in_box(lat, lng, box):
    (lat_lo, lat_hi), (lng_lo, lng_hi) = box
    return lat.between(lat_lo, lat_hi) & lng.between(lng_lo, lng_hi)


def coordinate_violations(geolocation: DataFrame, box=rules.WIDE_BOX) -> DataFrame:
    """Count and share of raw points outside the wide country box."""
    lat, lng = parse_number("geolocation_lat"), parse_number("geolocation_lng")
    (lat_lo, lat_hi), (lng_lo, lng_hi) = box
    outside = (lat < lat_lo) | (lat > lat_hi) | (lng < lng_lo) | (lng > lng_hi)
    counts = geolocation.agg(F.count(F.lit(1)).alias("rows"), F.count_if(outside).alias("violations"))
    return counts.select("rows", "violations",
                         F.when(F.col("rows") > 0, F.col("violations") * 100.0 / F.col("rows")).alias("percentage"))


DISTRIBUTION_COLUMNS = (("customers", "customer_state"), ("orders", "order_status"),
                        ("payments", "payment_type"), ("reviews", "review_score"))


def value_distribution(raw: dict, columns=DISTRIBUTION_COLUMNS) -> DataFrame:
    """Frequency and share of each raw value of the chosen columns (nulls left out)."""
    parts = []
    for table, column in columns:
        parts.append(raw[table].filter(F.col(column).isNotNull())
                     .groupBy(F.lit(column).alias("column_name"), F.col(column).alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    counts = _union(parts)
    # Each value's share of its column: the per-column totals (one row per
    # column) are joined back on the column name.
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("_total"))
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", "rows", (F.col("rows") * 100.0 / F.col("_total")).alias("share")))


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column``; ties by value."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col(column).asc()).limit(k))


def top_seller_states(sellers: DataFrame, k: int = 5) -> DataFrame:
    return top_values(sellers, "seller_state", k)


def top_catalog_categories(products: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with most product rows, translated after ranking.

    The English name comes from the last translation row (export order) with
    exactly that source name; an unmatched category keeps its own name.
    """
    top = top_values(products, "product_category_name", k).withColumnRenamed("product_category_name", "category")
    last = (categories.filter(F.col("product_category_name").isNotNull())
            .groupBy(F.col("product_category_name").alias("category"))
            .agg(F.max_by(F.struct(F.col("product_category_name_english").alias("e")),
                          F.col(schemas.ORDER_COLUMN)).alias("_last")))
    return (top.join(last, "category", "left")
            .select("category", "rows",
                    F.when(F.col("_last").isNotNull(), F.col("_last.e")).otherwise(F.col("category")).alias("english"),
                    F.col("_last").isNotNull().alias("translated"))
            .orderBy(F.col("rows").desc(), F.col("category").asc()))


def geo_density(geolocation: DataFrame, cell: float = 1.0, box=rules.MAP_BOX) -> DataFrame:
    """Raw points per grid cell of ``cell`` degrees inside the map box."""
    lat, lng = parse_number("geolocation_lat"), parse_number("geolocation_lng")
    return (geolocation.select(lat.alias("lat"), lng.alias("lng"))
            .filter(_in_box(F.col("lat"), F.col("lng"), box))
            .groupBy(F.floor(F.col("lat") / cell).cast("long").alias("lat_cell"),
                     F.floor(F.col("lng") / cell).cast("long").alias("lng_cell"))
            .agg(F.count(F.lit(1)).alias("points")))


def translation_coverage(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Raw product categories that the raw translation table does not translate."""
    used = products.select(F.col("product_category_name").alias("category")).filter(F.col("category").isNotNull())
    translated = categories.select(F.col("product_category_name").alias("category"))
    return used.distinct().join(translated, "category", "left_anti")


def monthly_order_counts(orders: DataFrame) -> DataFrame:
    """Raw orders per purchase month, empty months filled with 0, labelled by month end."""
    months = (orders.select(F.trunc(parse_timestamp("order_purchase_timestamp"), "month").alias("m"))
              .filter(F.col("m").isNotNull()).groupBy("m").agg(F.count(F.lit(1)).alias("orders")))
    span = months.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return (calendar.join(months, "m", "left")
            .select(F.last_day("m").alias("month_end"), F.coalesce(F.col("orders"), F.lit(0)).cast("long")
                    .alias("orders"))
            .orderBy("month_end"))


def seller_locations(sellers: DataFrame, geolocation: DataFrame, box=rules.MAP_BOX) -> DataFrame:
    """Each raw seller row at the first raw point of its zip prefix, inside the map box.

    The first point per zip is chosen with a per-zip minimum over the export
    order (combined map-side), so a zip holding many points stays cheap.
    """
    geo = geolocation.select(parse_number("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                             F.struct(F.col(schemas.ORDER_COLUMN).alias("o"),
                                      parse_number("geolocation_lat").alias("lat"),
                                      parse_number("geolocation_lng").alias("lng")).alias("_p"))
    first = (geo.filter(F.col("zip_code_prefix").isNotNull()).groupBy("zip_code_prefix")
             .agg(F.min("_p").alias("_p"))
             .select("zip_code_prefix", F.col("_p.lat").alias("latitude"), F.col("_p.lng").alias("longitude")))
    s = sellers.select("seller_id", parse_number("seller_zip_code_prefix").alias("zip_code_prefix"))
    return (s.filter(F.col("zip_code_prefix").isNotNull()).join(first, "zip_code_prefix", "inner")
            .filter(_in_box(F.col("latitude"), F.col("longitude"), box))
            .select("seller_id", F.col("zip_code_prefix").cast("long").alias("zip_code_prefix"),
                    "latitude", "longitude"))




def seller_density(sellers: DataFrame, geolocation: DataFrame, cell: float = 1.0, box=rules.MAP_BOX) -> DataFrame:
    """Raw seller rows per grid cell, each seller placed as in ``seller_locations``."""
    placed = seller_locations(sellers, geolocation, box)
    return (placed.groupBy(F.floor(F.col("latitude") / cell).cast("long").alias("lat_cell"),
                           F.floor(F.col("longitude") / cell).cast("long").alias("lng_cell"))
            .agg(F.count(F.lit(1)).alias("sellers")))

def offender_samples(raw: dict, n: int = 5) -> DataFrame:
    """Up to ``n`` records of each (table_name, rule) of ``offending_rows``, the most repeated first."""
    rank = F.row_number().over(Window.partitionBy("table_name", "rule").orderBy(F.desc("copies"), "record"))
    return offending_rows(raw).withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def row_checks(table: str) -> dict:
    """Every check of single raw rows, as conditions that mark offenders: gaps, value rules, time order and coordinates."""
    checks = {"incomplete_row": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in _columns(table)]), **value_rules().get(table, {})}
    if table == "orders":
        steps = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
        names = ("approved_before_purchase", "carrier_before_approval", "delivery_before_carrier")
        checks |= {name: parse_timestamp(later) < parse_timestamp(earlier) for name, earlier, later in zip(names, steps, steps[1:])}
    if table == "geolocation":
        places = zip(("geolocation_lat", "geolocation_lng"), rules.WIDE_BOX)
        checks["coordinate_outside_box"] = reduce(lambda a, b: a | b, [(parse_number(c) < low) | (parse_number(c) > high) for c, (low, high) in places])
    return checks


def row_counters(raw: dict) -> DataFrame:
    """Rows, non-null values and offenders of every row check, in one pass over each table.

    (report, table_name, item, measure, value): report ``schema`` has a column as item, ``checks`` a check with its
    number of rows and, as ``first``, the first offending row in export order.
    """
    parts = []
    for table in _tables(raw):
        columns, checks = _columns(table), row_checks(table)
        row = F.struct(F.col(schemas.ORDER_COLUMN), F.to_json(F.struct(*columns)).alias("json"))
        counts = raw[table].agg(F.count("*").alias("rows"), *[F.count(c).alias(f"n_{c}") for c in columns],
                                *[F.count_if(broken).alias(f"n_{name}") for name, broken in checks.items()],
                                *[F.min(F.when(broken, row))["json"].alias(f"first_{name}") for name, broken in checks.items()])

        def line(report: str, item: str | None, measure: str, column: str):
            return F.struct(F.lit(report).alias("report"), F.lit(schemas.raw_name(table)).alias("table_name"), F.lit(item).cast("string").alias("item"),
                            F.lit(measure).alias("measure"), F.col(column).cast("string").alias("value"))

        lines = [line("schema", None, "rows", "rows"), *[line("schema", c, "non_null", f"n_{c}") for c in columns],
                 *[line("checks", name, measure, f"{column}_{name}") for name in checks for measure, column in (("rows", "n"), ("first", "first"))]]
        parts.append(counts.select(F.inline(F.array(*lines))))
    return _union(parts)


# ---- Reference SQL (DuckDB) for the profiles above -------------------------------
# Each statement reads the raw extracts as views named after them (raw_orders,
# ...), applies the read-null tokens itself, and states what the matching
# report returns; the tests compare the reports with it.

def _duck_null(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in rules.READ_NULL_TOKENS)
    return f'CASE WHEN "{c}" IN ({tokens}) THEN NULL ELSE "{c}" END AS "{c}"'


def _duck_tables() -> str:
    ctes = []
    for table in schemas.TABLE_ORDER:
        cols = ", ".join(_duck_null(c) for c in schemas.raw_columns(table))
        ctes.append(f"t_{table} AS (SELECT {cols} FROM {schemas.raw_name(table)})")
    return "WITH " + ",\n".join(ctes)


_DUCK_WS = ("[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
            "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def _duck_number(c: str) -> str:
    s = f"regexp_replace(\"{c}\", '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _per_table(select_for) -> str:
    return _duck_tables() + "\n" + "\nUNION ALL\n".join(select_for(t) for t in schemas.TABLE_ORDER)


DUPLICATE_ROWS_SQL = _per_table(lambda t: (
    f"SELECT '{schemas.raw_name(t)}' AS table_name, (SELECT count(*) FROM t_{t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM t_{t})) AS distinct_rows, "
    f"(SELECT count(*) FROM t_{t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t_{t})) AS surplus_copies"))

DUPLICATE_KEYS_SQL = _per_table(lambda t: (
    f"SELECT '{schemas.raw_name(t)}' AS table_name, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(chr(34) + k + chr(34) for k in schemas.RAW_KEYS[t])} "
    f"FROM t_{t})) AS distinct_keys, (SELECT count(*) FROM t_{t}) - (SELECT count(*) FROM (SELECT DISTINCT "
    f"{', '.join(chr(34) + k + chr(34) for k in schemas.RAW_KEYS[t])} FROM t_{t})) AS surplus_rows"))

NULL_COUNTS_SQL = "SELECT * FROM (" + _per_table(lambda t: "\nUNION ALL\n".join(
    f"SELECT '{schemas.raw_name(t)}' AS table_name, '{c}' AS column_name, count(*) - count(\"{c}\") AS nulls "
    f"FROM t_{t}" for c in schemas.raw_columns(t))) + ") WHERE nulls > 0"

INCOMPLETE_ROWS_SQL = _per_table(lambda t: (
    f"SELECT '{schemas.raw_name(t)}' AS table_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {' OR '.join(chr(34) + c + chr(34) + ' IS NULL' for c in schemas.raw_columns(t))}) "
    f"AS incomplete_rows FROM t_{t}"))

PROFILE_SCHEMA_SQL = _per_table(lambda t: "\nUNION ALL\n".join(
    f"SELECT '{schemas.raw_name(t)}' AS table_name, '{c}' AS column_name, 'string' AS data_type, "
    f"count(*) AS rows, count(\"{c}\") AS non_null FROM t_{t}" for c in schemas.raw_columns(t)))

VALUE_DISTRIBUTION_SQL = _duck_tables() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, count(*) AS rows, "
    f"100.0 * count(*) / sum(count(*)) OVER () AS share FROM t_{t} WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\""
    for t, c in DISTRIBUTION_COLUMNS)

TOP_SELLER_STATES_SQL = _duck_tables() + """
SELECT seller_state, count(*) AS rows FROM t_sellers WHERE seller_state IS NOT NULL
GROUP BY seller_state ORDER BY rows DESC, seller_state ASC LIMIT 5"""

TRANSLATION_COVERAGE_SQL = _duck_tables() + """
SELECT DISTINCT product_category_name AS category FROM t_products WHERE product_category_name IS NOT NULL
EXCEPT
SELECT product_category_name FROM t_categories"""

COORDINATE_VIOLATIONS_SQL = _duck_tables() + f"""
, pts AS (SELECT {_duck_number('geolocation_lat')} AS lat, {_duck_number('geolocation_lng')} AS lng FROM t_geolocation)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE lat < -40 OR lat > 10 OR lng < -80 OR lng > -25) AS violations,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE lat < -40 OR lat > 10 OR lng < -80 OR lng > -25)
            / count(*) END AS percentage
FROM pts"""

GEO_DENSITY_SQL = _duck_tables() + f"""
, pts AS (SELECT {_duck_number('geolocation_lat')} AS lat, {_duck_number('geolocation_lng')} AS lng FROM t_geolocation)
SELECT CAST(floor(lat / 1.0) AS BIGINT) AS lat_cell, CAST(floor(lng / 1.0) AS BIGINT) AS lng_cell, count(*) AS points
FROM pts WHERE lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.98 AND -34.79
GROUP BY 1, 2"""

RULE_VIOLATIONS_SQL = _duck_tables() + f"""
SELECT 'price_not_positive' AS rule, count(*) FILTER (WHERE {_duck_number('price')} <= 0) AS violations
FROM t_order_items
UNION ALL SELECT 'freight_negative', count(*) FILTER (WHERE {_duck_number('freight_value')} < 0) FROM t_order_items
UNION ALL SELECT 'freight_zero', count(*) FILTER (WHERE {_duck_number('freight_value')} = 0) FROM t_order_items
UNION ALL SELECT 'payment_not_positive', count(*) FILTER (WHERE {_duck_number('payment_value')} <= 0) FROM t_payments
UNION ALL SELECT 'installments_not_positive', count(*) FILTER (WHERE {_duck_number('payment_installments')} <= 0)
FROM t_payments
UNION ALL SELECT 'weight_not_positive', count(*) FILTER (WHERE {_duck_number('product_weight_g')} <= 0) FROM t_products
UNION ALL SELECT 'length_not_positive', count(*) FILTER (WHERE {_duck_number('product_length_cm')} <= 0)
FROM t_products
UNION ALL SELECT 'height_not_positive', count(*) FILTER (WHERE {_duck_number('product_height_cm')} <= 0)
FROM t_products
UNION ALL SELECT 'width_not_positive', count(*) FILTER (WHERE {_duck_number('product_width_cm')} <= 0) FROM t_products
UNION ALL SELECT 'score_out_of_range', count(*) FILTER (WHERE {_duck_number('review_score')} < 1
                                                        OR {_duck_number('review_score')} > 5) FROM t_reviews
UNION ALL SELECT 'english_name_null', count(*) FILTER (WHERE product_category_name_english IS NULL)
FROM t_categories"""
