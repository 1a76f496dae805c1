"""Raw-data profiles against their reference SQL, run in DuckDB on the same files."""

import math
from decimal import Decimal

import duckdb
import pytest

from marketlake import from_raw, schemas
from marketlake.plans import profiling

CASES = {
    "duplicate_rows": profiling.DUPLICATE_ROWS_SQL,
    "duplicate_keys": profiling.DUPLICATE_KEYS_SQL,
    "null_counts": profiling.NULL_COUNTS_SQL,
    "incomplete_rows": profiling.INCOMPLETE_ROWS_SQL,
    "profile_schema": profiling.PROFILE_SCHEMA_SQL,
    "value_distribution": profiling.VALUE_DISTRIBUTION_SQL,
    "top_seller_states": profiling.TOP_SELLER_STATES_SQL,
    "translation_coverage": profiling.TRANSLATION_COVERAGE_SQL,
    "coordinate_violations": profiling.COORDINATE_VIOLATIONS_SQL,
    "geo_density": profiling.GEO_DENSITY_SQL,
    "rule_violations": profiling.RULE_VIOLATIONS_SQL,
}


def _canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_profile_matches_sql(spark, base, name):
    con = duckdb.connect()
    for table in schemas.TABLE_ORDER:
        raw = schemas.raw_name(table)
        con.execute(f"CREATE VIEW {raw} AS SELECT * FROM read_parquet('{base}/{raw}.parquet')")
    expected = _rows(con.execute(CASES[name]).fetchall())
    got = _rows([tuple(r) for r in getattr(from_raw, name)(spark, base).collect()])
    assert got == expected
