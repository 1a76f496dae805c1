"""Raw profiles and approximate metrics against direct pandas computations."""

import datetime as dt

import numpy as np
import pytest

import bruteforce as bf
from marketlake import from_raw, schemas


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/odd"


def test_profile_summary(spark, base):
    got = {(r.table_name, r.column_name): r for r in from_raw.profile_summary(spark, base).collect()}
    for table in ("customers", "order_items", "geolocation", "reviews"):
        raw = bf.read(base, table)
        for col in schemas.raw_columns(table):
            r = got[(schemas.raw_name(table), col)]
            values = [v for v in raw[col] if v is not None]
            assert r["count"] == len(values)
            assert r.distinct == len(set(values))
            if values:
                counts = {}
                for v in values:
                    counts[v] = counts.get(v, 0) + 1
                best = max(counts.values())
                assert (r.top, r.freq) == (min(v for v, n in counts.items() if n == best), best)
            if col in schemas.RAW_NUMERIC_COLUMNS[table]:
                nums = np.array([x for x in (bf.number(v) for v in values) if x is not None])
                assert r.num_count == len(nums)
                if len(nums):
                    assert r.mean == pytest.approx(nums.mean())
                    assert r.min == nums.min() and r.max == nums.max()
                    assert (r.p25, r.p50, r.p75) == pytest.approx(tuple(np.quantile(nums, [0.25, 0.5, 0.75])))
                if len(nums) > 1:
                    assert r.std == pytest.approx(nums.std(ddof=1))
            else:
                assert r.num_count is None


def test_top_catalog_categories(spark, base):
    products, categories = bf.read(base, "products"), bf.read(base, "categories")
    counts = products["product_category_name"].dropna().value_counts()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    last = {}
    for name, english in zip(categories["product_category_name"], categories["product_category_name_english"]):
        if name is not None:
            last[name] = english
    expected = [(c, n, last[c] if c in last else c, c in last) for c, n in ranked]
    got = [tuple(r) for r in from_raw.top_catalog_categories(spark, base).collect()]
    assert got == expected


def test_monthly_order_counts(spark, base):
    orders = bf.read(base, "orders")
    months = {}
    for t in (bf.ts(v) for v in orders["order_purchase_timestamp"]):
        if t is not None:
            key = (t.year, t.month)
            months[key] = months.get(key, 0) + 1
    rows = from_raw.monthly_order_counts(spark, base).collect()
    lo, hi = min(months), max(months)
    assert len(rows) == (hi[0] - lo[0]) * 12 + hi[1] - lo[1] + 1
    for r in rows:
        assert r.orders == months.get((r.month_end.year, r.month_end.month), 0)
        assert (r.month_end + dt.timedelta(days=1)).day == 1


def test_seller_locations(spark, base):
    sellers, geo = bf.read(base, "sellers"), bf.read(base, "geolocation")
    first = {}
    for z, lat, lng in zip(geo["geolocation_zip_code_prefix"], geo["geolocation_lat"], geo["geolocation_lng"]):
        zv = bf.number(z)
        if zv is not None and zv not in first:
            first[zv] = (bf.number(lat), bf.number(lng))
    expected = []
    for sid, z in zip(sellers["seller_id"], sellers["seller_zip_code_prefix"]):
        zv = bf.number(z)
        if zv is None or zv not in first:
            continue
        lat, lng = first[zv]
        if lat is not None and lng is not None and -33.75 <= lat <= 5.27 and -73.98 <= lng <= -34.79:
            expected.append((sid, int(zv), lat, lng))
    got = [tuple(r) for r in from_raw.seller_locations(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_sequence_violations(spark, base):
    o = bf.read(base, "orders")
    p, a = o["order_purchase_timestamp"].map(bf.ts), o["order_approved_at"].map(bf.ts)
    c, d = o["order_delivered_carrier_date"].map(bf.ts), o["order_delivered_customer_date"].map(bf.ts)

    def before(x, y):
        return sum(1 for u, v in zip(x, y) if u is not None and v is not None and u < v)
    row = from_raw.sequence_violations(spark, base).first()
    assert tuple(row) == (before(a, p), before(c, a), before(d, c))


def test_approximate_metrics_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = {r.state_code: r for r in from_raw.state_summary(spark, base).collect()}
    approx = {r.state_code: r for r in from_raw.approx_customers_by_state(spark, base).collect()}
    assert set(exact) == set(approx)
    for code, r in exact.items():
        for measure in ("customers", "orders"):
            e, a = getattr(r, measure), getattr(approx[code], measure)
            assert a == e if e < 100 else abs(a - e) <= 0.05 * e
    quartiles = from_raw.approx_price_quartiles(spark, base).collect()
    clean = bf.clean_all(base)
    f = bf.fact(clean)
    eng = dict(zip(*[bf.dim_product(clean)[c] for c in ("product_id", "product_category_name_english")]))
    by_cat = {}
    for p, price in zip(f["product_id"], f["price"]):
        by_cat.setdefault(eng.get(p), []).append(price)
    for r in quartiles:
        prices = sorted(by_cat[r.category])
        n = len(prices)
        assert r.items == n
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert value in prices
            lo, hi = prices.index(value), n - 1 - prices[::-1].index(value)
            target = q * (n - 1)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= max(1, 0.01 * n)


def test_counters_equal_the_single_reports(spark, data_dir):
    base = f"{data_dir}/odd"
    report = from_raw.profile_raw_catalog(spark, base).where("report in ('schema', 'checks')").collect()
    found = {(r.table_name, r.item, r.measure): r.value for r in report}
    for r in from_raw.profile_schema(spark, base).collect():
        assert found[r.table_name, r.column_name, "non_null"] == str(r.non_null) and found[r.table_name, None, "rows"] == str(r.rows)
    checks = {r.item: int(r.value) for r in report if r.report == "checks" and r.measure == "rows" and r.item != "incomplete_row"}
    expected = {r.rule: r.violations for r in from_raw.rule_violations(spark, base).collect()}
    expected |= from_raw.sequence_violations(spark, base).first().asDict()
    expected["coordinate_outside_box"] = from_raw.coordinate_violations(spark, base).first().violations
    assert checks == expected
    for r in from_raw.incomplete_rows(spark, base).collect():
        assert found[r.table_name, "incomplete_row", "rows"] == str(r.incomplete_rows)
    assert all((r.value is None) == (found[r.table_name, r.item, "rows"] == "0") for r in report if r.measure == "first")


def test_samples_cover_every_broken_rule(spark, data_dir):
    from marketlake.plans import profiling
    raw = from_raw.raw_tables(spark, f"{data_dir}/odd")
    listed = {(r.table_name, r.rule, r.record) for r in profiling.offending_rows(raw).collect()}
    samples = profiling.offender_samples(raw, n=2).collect()
    assert {(r.table_name, r.rule) for r in samples} == {x[:2] for x in listed}
    assert {(r.table_name, r.rule, r.record) for r in samples} <= listed and len(samples) <= 2 * len({x[:2] for x in listed})
