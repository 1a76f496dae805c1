"""The Spark cleaning jobs and metrics against the brute-force pandas model.

Runs on the small table set and on the odd set (nulls, repeated rows and
repeated keys).
"""

import re
from decimal import Decimal

import pandas as pd
import pytest

import bruteforce as bf
from marketlake import from_raw
from marketlake.plans import metrics

SETS = ["sf0.001", "odd"]


def _canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes, Decimal)):
        return _canon(v.item())
    return v


def _rows(frame_rows):
    return sorted((tuple(_canon(v) for v in r) for r in frame_rows), key=repr)


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


def model_rows(pdf):
    return _rows(pdf.itertuples(index=False, name=None))


@pytest.fixture(scope="module", params=SETS)
def case(request, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, bf.clean_all(base)


@pytest.mark.parametrize("table", ["customers", "sellers", "products", "categories", "geolocation",
                                   "orders", "order_items", "payments", "reviews"])
def test_clean_table(spark, case, table):
    base, expected = case
    got = spark_rows(getattr(from_raw, f"clean_{table}")(spark, base))
    assert got == model_rows(expected[table])


def test_fact_and_metrics(spark, case):
    base, expected = case
    f = bf.fact(expected)
    fact = from_raw.fact_order_items(spark, base)
    assert fact.count() == len(f)
    revenue = sum(f["total_item_value"])
    assert metrics.total_revenue(fact).collect()[0][0] == revenue
    assert metrics.total_orders(fact).collect()[0][0] == f["order_id"].nunique()
    assert metrics.items_sold(fact).collect()[0][0] == len(f)
    kpi = metrics.kpi_summary(fact).collect()[0]
    assert kpi.total_revenue == revenue and kpi.items_sold == len(f)
    per_order = f.groupby("order_id")["freight_value"].apply(
        lambda s: sum(x for x in s if x is not None and not pd.isna(x)) if s.notna().any() else None).dropna()
    if len(per_order):
        mean = (sum(per_order) / len(per_order)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert kpi.avg_shipping_cost_per_order == mean
    monthly = metrics.monthly_revenue(fact).collect()
    dated = f[f["purchase_date"].notna()]
    assert sum(r.total_revenue for r in monthly) == sum(dated["total_item_value"])
    share = metrics.order_status_share(fact).collect()
    assert sum(r.orders for r in share) == f["order_id"].nunique()


def test_filter_matching_nothing(spark, data_dir):
    fact = from_raw.fact_order_items(spark, f"{data_dir}/sf0.001")
    row = metrics.kpi_summary(fact, "1990-01-01", "1990-01-02").collect()[0]
    assert (row.total_revenue, row.total_orders, row.avg_ticket, row.items_sold,
            row.avg_shipping_cost_per_order) == (None, 0, None, 0, None)


def test_points_are_parsed_after_copies_are_dropped(spark, data_dir):
    plan = from_raw.clean_geolocation(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"regexp_extract\([^#]*geolocation_lat", plan)
    assert not re.search(r"regexp_extract\([^#]*geolocation_lat", plan[plan.index("Aggregate"):])
