"""Constraint checks on the clean tables: not-null, primary keys, foreign keys.

Spark tables carry no enforced constraints, so the declared ones are checked
as jobs that return the violations. Each check is one aggregation per table
(not-null, keys) or one anti join per relation (foreign keys), and the
per-table results are unioned into a single DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas


def _union(parts):
    return reduce(DataFrame.unionByName, parts)


def check_not_null(clean: dict, required=None) -> DataFrame:
    """Nulls per required column: (table_name, column_name, null_rows)."""
    required = required or schemas.REQUIRED_COLUMNS
    parts = []
    for table, columns in required.items():
        counts = clean[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(counts.selectExpr(f"'{table}' AS table_name",
                                       f"stack({len(columns)}, {stacked}) AS (column_name, null_rows)"))
    return _union(parts)


def _key_text(columns):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def check_primary_keys(clean: dict, keys=None) -> DataFrame:
    """Key values that repeat or have a null part: (table_name, key_value, rows).

    Rows are counted per key with map-side combining, so a key shared by many
    rows costs one partial count per task.
    """
    keys = keys or schemas.PRIMARY_KEYS
    parts = []
    for table, columns in keys.items():
        counted = clean[table].groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
        has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
        parts.append(counted.filter((F.col("rows") > 1) | has_null).select(
            F.lit(table).alias("table_name"), _key_text(columns).alias("key_value"), F.col("rows")))
    return _union(parts)


def check_foreign_keys(clean: dict, relations=None) -> DataFrame:
    """Non-null child values without a parent: (relation, missing_value, rows).

    Child values are counted first (combined map-side), so the anti join moves
    one row per distinct value instead of one per child row.
    """
    relations = relations or schemas.FOREIGN_KEYS
    parts = []
    for child, column, parent, parent_column in relations:
        values = (clean[child].filter(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("missing_value")).agg(F.count(F.lit(1)).alias("rows")))
        keys = clean[parent].select(F.col(parent_column).alias("missing_value"))
        parts.append(values.join(keys, "missing_value", "left_anti").select(
            F.lit(f"{child}.{column}").alias("relation"), F.col("missing_value").cast("string"), "rows"))
    return _union(parts)


def violation_flags(clean: dict, table: str, required=None, keys=None, relations=None) -> DataFrame:
    """The table's rows with one boolean column per rule it breaks.

    Columns are named ``not_null:<column>``, ``primary_key`` and
    ``foreign_key:<column>``; a rule that does not apply is absent.
    """
    required = required or schemas.REQUIRED_COLUMNS
    keys = keys or schemas.PRIMARY_KEYS
    relations = relations or schemas.FOREIGN_KEYS
    df = clean[table]
    flags = {f"not_null:{c}": F.col(c).isNull() for c in required.get(table, ())}
    if table in keys:
        cols = list(keys[table])
        # Keys held by more than one row, counted with map-side combining and
        # joined back; a key with a null part breaks the rule on its own.
        has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        repeated = (df.filter(~has_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1).select(*cols, F.lit(True).alias("_repeated_key")))
        df = df.join(repeated, cols, "left")
        flags["primary_key"] = has_null | F.col("_repeated_key").isNotNull()
    for child, column, parent, parent_column in relations:
        if child != table:
            continue
        marker = f"_has_parent_{column}"
        parents = clean[parent].select(F.col(parent_column).alias(column)).distinct().withColumn(marker, F.lit(True))
        df = df.join(parents, column, "left")
        flags[f"foreign_key:{column}"] = F.col(column).isNotNull() & F.col(marker).isNull()
    return df.select(*[v.alias(k) for k, v in flags.items()])


def integrity_report(clean: dict, required=None, keys=None, relations=None) -> DataFrame:
    """Rows breaking each rule, per table: (table_name, rule, violations).

    Built from the three aggregate-first checks, so no row-level join runs:
    key violations are the rows of repeated or partly null keys, and
    foreign-key violations the child rows of missing parent values. Every
    applicable rule appears, with 0 when nothing breaks it.
    """
    required = required or schemas.REQUIRED_COLUMNS
    keys = keys or schemas.PRIMARY_KEYS
    relations = relations or schemas.FOREIGN_KEYS
    spark = next(iter(clean.values())).sparkSession
    rules = ([(t, f"not_null:{c}") for t, cols in required.items() for c in cols]
             + [(t, "primary_key") for t in keys]
             + [(child, f"foreign_key:{col}") for child, col, _, _ in relations])
    all_rules = spark.createDataFrame(rules, "table_name string, rule string")
    not_null = check_not_null(clean, required).select(
        "table_name", F.concat(F.lit("not_null:"), "column_name").alias("rule"), F.col("null_rows").alias("n"))
    key_rows = check_primary_keys(clean, keys).groupBy("table_name").agg(F.sum("rows").alias("n")).select(
        "table_name", F.lit("primary_key").alias("rule"), "n")
    orphans = check_foreign_keys(clean, relations).groupBy("relation").agg(F.sum("rows").alias("n")).select(
        F.split("relation", "[.]")[0].alias("table_name"),
        F.concat(F.lit("foreign_key:"), F.split("relation", "[.]")[1]).alias("rule"), "n")
    found = not_null.unionByName(key_rows).unionByName(orphans)
    return (all_rules.join(found, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("violations")))


def violations_per_table(clean: dict) -> DataFrame:
    """Rows per table and rows breaking any rule (a row counts once)."""
    parts = []
    for table in schemas.TABLE_ORDER:
        flags = violation_flags(clean, table)
        any_rule = reduce(lambda a, b: a | b, [F.col(f"`{r}`") for r in flags.columns], F.lit(False))
        parts.append(flags.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_rule).alias("violations"))
                     .select(F.lit(table).alias("table_name"), "rows", "violations"))
    return _union(parts)
