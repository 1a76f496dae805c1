"""Finds keys and relationships in raw tables that nobody has declared."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.sqltext import Sql
from marketlake.functions.text import strip_whitespace_sql
from marketlake.operators.rows import drop_empty_rows
from marketlake.session import run_dir

#: Texts of this many characters or more are compared by their SHA-256, which is as long.
LONG_TEXT = 64
#: Rows searched for repeated values before a larger table is tested as a whole, and groups of equal rows compared at once.
NEIGHBOURS, GROUPS = 100_000, 64


def _comparable(c: str) -> Column:
    """The text, or a digest of a long one: no text shorter than 64 characters equals a digest."""
    return F.when(F.char_length(c) >= LONG_TEXT, F.sha2(F.col(c).cast("binary"), 256)).otherwise(F.col(c))


def smallest_keys(columns: int, agreements: set[frozenset[int]]) -> list[frozenset[int]]:
    """The smallest column sets that lie within none of the agreements.

    An agreement is a set of columns in which two different rows are equal, so no part of it is a key.
    """
    found = [frozenset()]
    for agreement in agreements:
        broken = [k for k in found if k <= agreement]
        found = [k for k in found if not k <= agreement]
        for key in sorted({k | {c} for k in broken for c in range(columns) if c not in agreement}, key=len):
            if not any(k <= key for k in found):
                found.append(key)
    return found


def _digest(columns: list[str]) -> Column:
    """128 bits that tell the values of these columns apart, nulls included."""
    nulls = F.concat(F.lit(""), *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *columns).alias(f"d{seed}") for seed in (1, 2)])


def _agreements(rows: DataFrame, keys: list[frozenset[int]]) -> dict[frozenset[int], set[frozenset[int]]]:
    """For each set of columns that is no key, in which columns some pairs of its equal rows agree; nothing for a key.

    Only digests of the sets are shuffled. Of the rows that are equal in a set, some of the smallest groups are looked
    up again, and in each the smallest and the largest row are compared.
    """
    columns = rows.columns
    digests = F.posexplode(F.array(*[_digest([columns[i] for i in sorted(key)]) for key in keys])).alias("number", "digest")
    repeated = rows.select(digests).groupBy("number", "digest").agg(F.count("*").alias("n")).where("n > 1")
    groups = repeated.groupBy("number", F.pmod("digest.d1", F.lit(GROUPS))).agg(F.min(F.struct("n", "digest")).alias("least")).select("number", "least.digest")
    members = rows.select(F.struct(*columns).alias("row"), digests).join(F.broadcast(groups), ["number", "digest"])
    ends = members.groupBy("number", "digest").agg(F.min("row").alias("low"), F.max("row").alias("high"))
    same = [F.when(F.col(f"low.{c}").eqNullSafe(F.col(f"high.{c}")), F.lit(i)) for i, c in enumerate(columns)]
    found: dict = {}
    for number, agreement in ends.select("number", F.array_compact(F.array(*same)).alias("columns")).distinct().collect():
        found.setdefault(keys[number], set()).add(frozenset(agreement))
    return found


def _neighbours(rows: DataFrame, count: int) -> DataFrame:
    """Some of the rows, with others that share a value with them."""
    share = -(-count * len(rows.columns) // NEIGHBOURS)
    return rows.where(reduce(lambda a, b: a | b, [F.pmod(F.xxhash64(c), F.lit(share)) == 0 for c in rows.columns])).limit(2 * NEIGHBOURS)


def minimal_keys(table: DataFrame, columns) -> DataFrame | None:
    """All minimal keys of a table's different, not wholly null rows: (key_columns, null_rows); None with fewer than two rows.

    Pairs of rows that agree in some columns rule out all subsets of these at once. Of a large table, some rows are
    searched for such pairs first. The smallest sets not ruled out are then tested against all rows; each is proven to
    be a key or yields further pairs. What remains is complete and minimal.
    """
    spark, columns = table.sparkSession, list(columns)
    path = run_dir(spark, "different-rows")
    drop_empty_rows(table, columns).select(*[_comparable(c).alias(c) for c in columns]).distinct().write.parquet(path)
    rows = spark.read.parquet(path)
    count, agreements = rows.count(), set()
    if count < 2:
        return None
    if count > NEIGHBOURS:
        part = f"{path}-neighbours"
        _neighbours(rows, count).write.parquet(part)
    for tested in ([spark.read.parquet(part)] if count > NEIGHBOURS else []) + [rows]:
        proven = set()
        while open_ := [k for k in smallest_keys(len(columns), agreements) if k not in proven]:
            found = _agreements(tested, open_)
            proven.update(k for k in open_ if k not in found)
            agreements.update(*found.values())
    keys = sorted(smallest_keys(len(columns), agreements), key=sorted)
    nulls = [F.count_if(reduce(lambda a, b: a | b, [F.col(columns[i]).isNull() for i in key])) for key in keys]
    listed = [F.struct(F.lit(",".join(columns[i] for i in sorted(key))).alias("key_columns"), n.alias("null_rows")) for key, n in zip(keys, nulls)]
    return rows.agg(F.array(*listed).alias("keys")).select(F.inline("keys"))


def key_discovery(raw: dict) -> DataFrame:
    """All minimal keys of each raw table, noise_flag left out: (table_name, key_columns, null_rows)."""
    tables = {t: raw[t] for t in schemas.TABLE_ORDER}
    with ThreadPoolExecutor(max_workers=4) as pool:
        keys = list(pool.map(lambda t: minimal_keys(tables[t], schemas.RAW_TABLES[t][1]), tables))
    found = [df.select(F.lit(schemas.raw_name(t)).alias("table_name"), "key_columns", "null_rows") for t, df in zip(tables, keys) if df is not None]
    spark = next(iter(tables.values())).sparkSession
    return reduce(DataFrame.union, found, spark.createDataFrame([], "table_name string, key_columns string, null_rows long"))


def inclusion_discovery(raw: dict) -> DataFrame:
    """Which raw columns share values with which others, and how many: a row for each ordered pair with a value in common.

    All columns are turned into (value, column) and counted once. Each value then knows the columns that hold it, at most
    as many as there are columns, and adds to the counts of their pairs.
    """
    parts = []
    for table in schemas.TABLE_ORDER:
        columns = schemas.RAW_TABLES[table][1]
        values = [F.struct(F.lit(f"{schemas.raw_name(table)}.{c}").alias("name"), F.expr(Sql(f"nullif({strip_whitespace_sql(c)}, '')")).alias("value")) for c in columns]
        parts.append(raw[table].select(F.inline(F.array(*values))).where("value is not null").select("name", _comparable("value").alias("value")))
    counted = reduce(DataFrame.union, parts).groupBy("value", "name").agg(F.count("*").alias("n"))
    held = counted.groupBy("value").agg(F.collect_list(F.struct("name", "n")).alias("columns"))
    pairs = held.select(F.explode("columns").alias("child"), "columns").select("child", F.explode("columns").alias("parent"))
    pairs = pairs.groupBy(F.col("child.name").alias("child_column"), F.col("parent.name").alias("parent_column")).agg(F.sum("child.n").alias("rows"), F.count("*").alias("values"))
    # a column's pair with itself counts all its rows and values; a window holds at most one row per column
    same, own = Window.partitionBy("child_column"), F.col("child_column") == F.col("parent_column")
    pairs = pairs.withColumns({f"child_{c}": F.max(F.when(own, F.col(c))).over(same) for c in ("rows", "values")})
    return pairs.where(~own).select("child_column", "parent_column", "child_rows", F.col("rows").alias("matched_rows"), "child_values", F.col("values").alias("matched_values"))
