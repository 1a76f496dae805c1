"""Reading the raw marketplace extracts.

Each raw table is read with its declared all-text schema. Whole values equal
to a read-null token become null, and every row carries its export position
(source file, then position in the file) so that later "keep the first row"
rules follow the export order even after Spark has split and shuffled it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import rules, schemas
from marketlake.functions.sqltext import ident, in_list

ORDER = schemas.ORDER_COLUMN
# Session setting: deal the rows of every raw table to this many tasks after the
# scan. Useful for extracts written as one file with one row group, which a single
# task would otherwise clean alone; unset, tables keep the partitions of their scan.
PARTITIONS_SETTING = "marketlake.read.partitions"
# Session setting: the format of the raw extracts, parquet (unset) or csv.
FORMAT_SETTING = "marketlake.read.format"
# Quoted values may hold line breaks, so a file is read as a whole; an export of
# many files is read in parallel. White space around values belongs to them.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was ever written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def raw_path(base: str, table: str, fmt: str = "parquet") -> str:
    """Location of a raw extract under ``base``, e.g. base/raw_orders.parquet."""
    return f"{base.rstrip('/')}/{schemas.raw_name(table)}.{fmt}"


def raw_format(spark: SparkSession) -> str:
    """The format in which the session reads raw extracts."""
    return spark.conf.get(FORMAT_SETTING, "parquet")


def null_read_tokens(df: DataFrame, columns, tokens=rules.READ_NULL_TOKENS) -> DataFrame:
    """Replace whole values equal to a read-null token by null."""
    listed = in_list(tokens)
    return df.withColumns({
        c: F.expr(f"CASE WHEN {ident(c)} IN {listed} THEN CAST(NULL AS STRING) ELSE {ident(c)} END")
        for c in columns
    })


def export_order(fmt: str):
    """The export-order struct column of a raw read: (file, row[, seq])."""
    if fmt == "parquet":
        return F.struct(F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.row_index").alias("row"))
    # Text formats have no row index: within one file split the generated id
    # grows with the position, and splits are ordered by their start offset.
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("row"),
                    F.monotonically_increasing_id().alias("seq"))


class RawTableError(Exception):
    """A raw extract could not be read with its declared columns."""


def raw_schema(table: str) -> T.StructType:
    """Declared all-text schema of a raw extract, noise_flag included."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in schemas.raw_columns(table)])


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export as text, its columns named by its header in whatever order they stand.

    An export without the optional ``noise_flag`` gets it as nulls.
    """
    columns = dict.fromkeys([*spark.read.options(**CSV_OPTIONS).csv(path).columns, "noise_flag"])
    return spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).options(**CSV_OPTIONS).csv(path)


def read_raw_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                   with_order: bool = True, validate: bool = False) -> DataFrame:
    """Read one raw extract as text columns plus its export order.

    The declared schema is applied without inference, so building a job reads
    no file footers (of CSV, only a header). With ``validate`` the extract's own columns are checked
    first and RawTableError is raised when a declared column is missing or is
    not text; the optional ``noise_flag`` reads as null when absent.
    """
    if validate:
        found = dict(spark.read.format(fmt).options(**CSV_OPTIONS if fmt == "csv" else {}).load(path).dtypes)
        missing = [c for c in schemas.RAW_TABLES[table][1] if c not in found]
        if missing:
            raise RawTableError(f"{path}: missing declared columns {', '.join(missing)}")
        typed = [f"{c} ({found[c]})" for c in schemas.raw_columns(table) if found.get(c, "string") != "string"]
        if typed:
            raise RawTableError(f"{path}: columns that are not text: {', '.join(typed)}")
    df = read_csv_export(spark, path) if fmt == "csv" else spark.read.schema(raw_schema(table)).format(fmt).load(path)
    cols = list(schemas.raw_columns(table))
    if with_order:
        df = df.select(*cols, export_order(fmt).alias(ORDER))
    return null_read_tokens(_dealt(df), cols)


def _dealt(df: DataFrame) -> DataFrame:
    partitions = df.sparkSession.conf.get(PARTITIONS_SETTING, None)
    if not partitions:
        return df
    # The task number is not deterministic, so Catalyst keeps later row filters,
    # with the text rules they contain, out of the scan's own task.
    task = "_task"
    return df.repartition(int(partitions)).withColumn(task, F.spark_partition_id()).filter(F.col(task) >= 0)


def read_raw_catalog(spark: SparkSession, base: str, fmt: str | None = None, tables=None,
                     with_order: bool = True) -> dict:
    """All raw extracts under ``base`` as {short table name: DataFrame}, in the session's format unless ``fmt`` names one."""
    fmt = fmt or raw_format(spark)
    tables = tables or schemas.TABLE_ORDER
    return {t: read_raw_table(spark, raw_path(base, t, fmt), t, fmt, with_order) for t in tables}


INGEST_SCHEMA = "table_name string, loaded boolean, rows long, error string"


def ingest_raw_catalog(spark: SparkSession, base: str, fmt: str | None = None) -> DataFrame:
    """Load status of each raw extract: (table_name, loaded, rows, error).

    A table that fails to load or to be counted is reported with its error and
    does not stop the others. Row counts include empty and repeated rows.
    """
    fmt = fmt or raw_format(spark)

    def status(table: str) -> tuple:
        try:
            df = read_raw_table(spark, raw_path(base, table, fmt), table, fmt, with_order=False, validate=True)
            return table, True, df.count(), None
        except Exception as exc:  # any read failure is reported, not raised
            return table, False, None, f"{type(exc).__name__}: {str(exc).splitlines()[0][:500]}"

    with ThreadPoolExecutor(max_workers=len(schemas.TABLE_ORDER)) as pool:
        return spark.createDataFrame(list(pool.map(status, schemas.TABLE_ORDER)), INGEST_SCHEMA)
