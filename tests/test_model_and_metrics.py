"""Dimensions, metrics and integrity checks against the brute-force model."""

import pandas as pd
import pytest

import bruteforce as bf
from marketlake import from_raw
from marketlake.plans import integrity, metrics


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir, spark):
    base = f"{data_dir}/{request.param}"
    clean = bf.clean_all(base)
    return base, clean, bf.fact(clean), from_raw.star(spark, base), from_raw.clean(spark, base)


def _null(v):
    return v is None or (isinstance(v, float) and v != v) or v is pd.NaT


def test_dim_product_and_payment(case):
    _, clean, _, star, _ = case
    exp = {tuple(None if _null(v) else v for v in r) for r in bf.dim_product(clean).itertuples(index=False)}
    got = {(r.product_id, r.product_category_name, r.product_category_name_english)
           for r in star["dim_product"].collect()}
    assert got == exp
    exp = {tuple(None if _null(v) else v for v in r) for r in bf.dim_payment(clean).itertuples(index=False)}
    got = {tuple(r) for r in star["dim_payment"].collect()}
    assert got == exp


def test_dim_time_and_zip(case):
    _, clean, _, star, _ = case
    dates = {t.date() for t in clean["orders"]["order_purchase_timestamp"] if not _null(t)}
    rows = star["dim_time"].collect()
    assert {r.date for r in rows} == dates
    assert all(r.year_month == r.date.strftime("%Y-%m") and r.quarter == (r.date.month - 1) // 3 + 1 for r in rows)
    geo = clean["geolocation"]
    zips = star["dim_zip_codes"].collect()
    assert {r.zip_code_prefix for r in zips} == set(geo["geolocation_zip_code_prefix"])
    for r in zips[:50]:
        g = geo[geo["geolocation_zip_code_prefix"] == r.zip_code_prefix]
        assert r.total_locations == len(g)
        assert r.city == bf.mode_of(list(g["geolocation_city"]))
        assert r.state == bf.mode_of(list(g["geolocation_state"]))
        assert abs(r.avg_lat - g["geolocation_lat"].mean()) < 1e-6


def test_category_metrics(case):
    _, clean, f, star, _ = case
    dp = bf.dim_product(clean)
    eng = dict(zip(dp["product_id"], dp["product_category_name_english"]))
    exp = bf.revenue_by(f, [eng.get(p) for p in f["product_id"]])
    got = {r.category: r.total_revenue for r in metrics.revenue_by_category(star["fact_order_items"],
                                                                            star["dim_product"]).collect()}
    assert got == exp
    top = metrics.top_categories(star["fact_order_items"], star["dim_product"]).collect()
    ranked = sorted(exp.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
    assert [(r.category, r.total_revenue) for r in top] == ranked


def test_payment_and_state_metrics(case):
    _, clean, f, star, _ = case
    pay = dict(zip(*[bf.dim_payment(clean)[c] for c in ("order_id", "payment_type")]))
    paid = f[f["order_id"].isin(set(pay))]
    exp = bf.revenue_by(paid, [pay[o] for o in paid["order_id"]])
    got = {r.payment_type: r.total_revenue for r in metrics.revenue_by_payment_type(
        star["fact_order_items"], star["dim_payment"]).collect()}
    assert got == exp
    state = dict(zip(clean["customers"]["customer_id"], clean["customers"]["customer_state"]))
    g = f[f["customer_id"].isin(set(state))].copy()
    g["state"] = [state[c] for c in g["customer_id"]]
    rows = {r.state_code: r for r in metrics.state_summary(star["fact_order_items"], star["dim_customer"]).collect()}
    assert set(rows) == set(g["state"])
    for code, part in g.groupby("state", dropna=False):
        code = None if _null(code) else code
        r = rows[code]
        total = sum(part["total_item_value"])
        assert (r.customers, r.orders, r.total_revenue) == (part["customer_id"].nunique(),
                                                             part["order_id"].nunique(), total)
        assert r.avg_ticket == bf.half_up(total, len(part))
        assert r.state_name == bf.STATE_NAMES.get(code, "No informado")
    freight = metrics.freight_by_state(star["fact_order_items"], star["dim_customer"]).collect()
    assert len(freight) == min(15, len(rows))


def test_monthly_and_status(case):
    _, clean, f, star, _ = case
    fact = star["fact_order_items"]
    dated = f[f["purchase_date"].notna()]
    months = [d.strftime("%Y-%m") for d in dated["purchase_date"]]
    assert {r.year_month: r.total_revenue for r in metrics.monthly_revenue(fact).collect()} == \
        bf.revenue_by(dated, months)
    orders = {}
    for m, o in zip(months, dated["order_id"]):
        orders.setdefault(m, set()).add(o)
    assert {r.year_month: r.total_orders for r in metrics.monthly_orders(fact).collect()} == \
        {m: len(s) for m, s in orders.items()}
    share = metrics.order_status_share(fact).collect()
    total = f["order_id"].nunique()
    for r in share:
        assert r.percentage == bf.half_up(r.orders * 100, total)


def test_integrity_checks(case):
    _, clean, _, _, sclean = case
    nn = {(r.table_name, r.column_name): r.null_rows for r in integrity.check_not_null(sclean).collect()}
    assert nn[("payments", "payment_sequential")] == int(clean["payments"]["payment_sequential"].isna().sum())
    assert nn[("order_items", "order_item_id")] == int(clean["order_items"]["order_item_id"].isna().sum())
    fk = {(r.relation, r.missing_value): r.rows for r in integrity.check_foreign_keys(sclean).collect()}
    cats = set(clean["categories"]["product_category_name"])
    exp = {}
    for c in clean["products"]["product_category_name"]:
        if c is not None and c not in cats:
            exp[("products.product_category_name", c)] = exp.get(("products.product_category_name", c), 0) + 1
    assert {k: v for k, v in fk.items() if k[0] == "products.product_category_name"} == exp
    pk = integrity.check_primary_keys(sclean).collect()
    pay_nulls = clean["payments"][clean["payments"]["payment_sequential"].isna()]
    assert sum(r.rows for r in pk if r.table_name == "payments") >= len(pay_nulls)
    report = {(r.table_name, r.rule): r.violations for r in integrity.integrity_report(sclean).collect()}
    assert report[("payments", "not_null:payment_sequential")] == nn[("payments", "payment_sequential")]
    assert report[("products", "foreign_key:product_category_name")] == sum(exp.values())
