"""Jobs over CSV exports give what they give over the same extracts in Parquet."""

import os
import tempfile

import pytest

from marketlake import from_raw, schemas
from marketlake.sources.raw import FORMAT_SETTING, raw_path, raw_schema


@pytest.fixture(scope="module")
def exports(spark, data_dir):
    """All raw tables as CSV with their columns in reverse order; customers without the optional noise_flag.

    Geolocation keeps it, because rows that differ in any column are no copies of each other.
    """
    folder = tempfile.mkdtemp(prefix="csv-extracts-")
    for table in schemas.TABLE_ORDER:
        rows = spark.read.schema(raw_schema(table)).parquet(raw_path(os.path.join(data_dir, "odd"), table)).coalesce(1)
        columns = [c for c in reversed(rows.columns) if c != "noise_flag" or table != "customers"]
        rows.select(*columns).write.options(header=True, quoteAll=True, escape='"', emptyValue="", nullValue="", ignoreLeadingWhiteSpace=False,
                                            ignoreTrailingWhiteSpace=False).csv(raw_path(folder, table, "csv"))
    return folder


@pytest.fixture
def csv_session(spark):
    spark.conf.set(FORMAT_SETTING, "csv")
    yield spark
    spark.conf.unset(FORMAT_SETTING)


def rows(df):
    return sorted(df.collect(), key=str)


@pytest.mark.parametrize("job", ["clean_customers", "clean_reviews", "clean_order_items", "clean_geolocation", "top_categories"])
def test_same_result_from_csv(spark, data_dir, exports, csv_session, job):
    found = rows(getattr(from_raw, job)(csv_session, exports))
    spark.conf.unset(FORMAT_SETTING)
    expected = rows(getattr(from_raw, job)(spark, os.path.join(data_dir, "odd")))
    assert found == expected and expected


def test_load_status_of_csv_exports(csv_session, exports):
    status = {r.table_name: r for r in from_raw.ingest_raw_catalog(csv_session, exports).collect()}
    assert set(status) == set(schemas.TABLE_ORDER) and all(r.loaded for r in status.values()), status
    assert status["reviews"].rows == csv_session.read.parquet(raw_path(os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "reviews")).count()
