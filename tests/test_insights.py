"""Seller, delivery, review, customer, payment and shipping analyses against plain pandas."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest

import bruteforce as bf
from marketlake import from_raw


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    base = f"{data_dir}/{request.param}"
    clean = bf.clean_all(base)
    return base, clean, bf.fact(clean)


def _some(v):
    return None if v is None or v != v else v


def _days(a, b):
    """Whole calendar days from b to a, or None."""
    return None if pd.isna(a) or pd.isna(b) else (a.date() - b.date()).days


def _near(a, b):
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_seller_performance(spark, case):
    base, clean, fact = case
    orders = {o.order_id: _days(o.order_delivered_customer_date, o.order_estimated_delivery_date) for o in clean["orders"].itertuples()}
    states = dict(zip(clean["sellers"]["seller_id"], clean["sellers"]["seller_state"]))
    got = {r.seller_id: r for r in from_raw.seller_performance(spark, base).collect()}
    assert set(got) == set(fact["seller_id"])
    for seller, rows in fact.groupby("seller_id"):
        delays = [orders[o] for o in set(rows["order_id"]) if orders[o] is not None]
        r = got[seller]
        assert (r.items, r.revenue, r.seller_state) == (len(rows), sum(rows["total_item_value"], Decimal(0)), _some(states[seller]))
        assert _near(r.avg_delay_days, sum(delays) / len(delays) if delays else None)


def test_delivery_times(spark, case):
    base, clean, _ = case
    states = dict(zip(clean["customers"]["customer_id"], clean["customers"]["customer_state"]))
    groups = defaultdict(list)
    for o in clean["orders"].itertuples():
        if not pd.isna(o.order_purchase_timestamp):
            groups[o.order_purchase_timestamp.strftime("%Y-%m"), _some(states[o.customer_id])].append(o)
    got = {(r.year_month, r.customer_state): r for r in from_raw.delivery_times(spark, base).collect()}
    assert set(got) == set(groups)
    for key, orders in groups.items():
        spans = [(o.order_delivered_customer_date - o.order_purchase_timestamp).total_seconds() / 86400 for o in orders if not pd.isna(o.order_delivered_customer_date)]
        late = [d for o in orders if (d := _days(o.order_delivered_customer_date, o.order_estimated_delivery_date)) is not None]
        assert got[key].orders == len(orders) and got[key].late_orders == sum(d > 0 for d in late)
        assert _near(got[key].days_to_delivery, sum(spans) / len(spans) if spans else None)
        assert _near(got[key].avg_delay_days, sum(late) / len(late) if late else None)


def test_review_scores(spark, case):
    base, clean, fact = case
    products = bf.dim_product(clean)
    english = dict(zip(products["product_id"], products["product_category_name_english"]))
    bought = defaultdict(set)
    for f in fact.itertuples():
        if not pd.isna(f.order_purchase_timestamp):
            bought[f.order_id].add((_some(english.get(f.product_id)), f.order_purchase_timestamp.strftime("%Y-%m")))
    expected = defaultdict(Counter)
    for r in clean["reviews"].itertuples():
        for key in bought[r.order_id]:
            expected[key][int(r.review_score)] += 1
    got = {(r.category, r.year_month): r for r in from_raw.review_scores(spark, base).collect()}
    assert set(got) == set(expected)
    for key, scores in expected.items():
        assert [got[key][f"score_{n}"] for n in range(1, 6)] == [scores[n] for n in range(1, 6)]
        assert _near(got[key].mean_score, sum(n * c for n, c in scores.items()) / scores.total())


def test_repeat_customers_and_cohorts(spark, case):
    base, clean, fact = case
    person = {c.customer_id: _some(c.customer_unique_id) for c in clean["customers"].itertuples()}
    accounts = Counter(p for p in person.values() if p is not None)
    repeats = fact[[accounts.get(person[c], 0) > 1 for c in fact["customer_id"]]]
    (r,) = from_raw.repeat_customers(spark, base).collect()
    assert (r.persons, r.repeat_persons) == (len(accounts), sum(n > 1 for n in accounts.values()))
    assert (r.orders, r.repeat_orders) == (fact["order_id"].nunique(), repeats["order_id"].nunique())
    assert (r.revenue, r.repeat_revenue) == (sum(fact["total_item_value"]), sum(repeats["total_item_value"], Decimal(0)))
    assert r.order_percentage == bf.half_up(100 * r.repeat_orders, r.orders)

    bought = [(person[f.customer_id], f.order_purchase_timestamp.year * 12 + f.order_purchase_timestamp.month - 1, f.order_id, f.total_item_value)
              for f in fact.itertuples() if person[f.customer_id] is not None and not pd.isna(f.order_purchase_timestamp)]
    first = {}
    for who, month, _, _ in bought:
        first[who] = min(month, first.get(who, month))
    expected = defaultdict(lambda: (set(), set(), []))
    for who, month, order, value in bought:
        row = expected[f"{first[who] // 12:04d}-{first[who] % 12 + 1:02d}", month - first[who]]
        row[0].add(who), row[1].add(order), row[2].append(value)
    got = {(r.cohort_month, r.months_since): (r.persons, r.orders, r.revenue) for r in from_raw.cohort_retention(spark, base).collect()}
    assert got == {k: (len(p), len(o), sum(v)) for k, (p, o, v) in expected.items()}


def test_payment_reconciliation(spark, case):
    base, clean, fact = case
    cost, paid = defaultdict(Decimal), defaultdict(Decimal)
    for f in fact.itertuples():
        cost[f.order_id] += f.total_item_value
    for p in clean["payments"].itertuples():
        paid[p.order_id] += p.payment_value
    got = {r.order_id: (r.item_value, r.paid_value, r.difference) for r in from_raw.payment_reconciliation(spark, base).collect()}
    assert got == {o: (cost.get(o), paid.get(o), paid.get(o, 0) - cost.get(o, 0)) for o in {*cost, *paid}}


def test_shipping_lanes(spark, case):
    base, clean, fact = case
    places = {r.zip_code_prefix: (r.avg_lat, r.avg_lng) for r in from_raw.dim_zip_codes(spark, base).collect()}
    sellers = {s.seller_id: (_some(s.seller_state), places.get(_some(s.seller_zip_code_prefix))) for s in clean["sellers"].itertuples()}
    customers = {c.customer_id: (_some(c.customer_state), places.get(_some(c.customer_zip_code_prefix))) for c in clean["customers"].itertuples()}
    lanes = defaultdict(list)
    for f in fact.itertuples():
        (a, here), (b, there) = sellers[f.seller_id], customers[f.customer_id]
        km = None
        if here and there:
            (x, u), (y, v) = (map(math.radians, p) for p in (here, there))
            km = 6371 * math.acos(min(1, math.sin(x) * math.sin(y) + math.cos(x) * math.cos(y) * math.cos(u - v)))
        lanes[a, b].append(km)
    got = {(r.seller_state, r.customer_state): r for r in from_raw.shipping_lanes(spark, base).collect()}
    assert set(got) == set(lanes)
    for key, kms in lanes.items():
        known = [k for k in kms if k is not None]
        assert (got[key].items, got[key].located_items) == (len(kms), len(known))
        assert (got[key].avg_distance_km is None) == (not known)
        assert not known or abs(got[key].avg_distance_km - sum(known) / len(known)) < 1e-3


def test_offending_rows_match_the_counts(spark, case):
    base = case[0]
    listed = from_raw.offending_rows(spark, base).collect()
    copies = Counter()
    for r in listed:
        copies[r.rule] += r.copies
    for r in from_raw.rule_violations(spark, base).collect():
        assert copies[r.rule] == r.violations
    surplus = sum(r.surplus_copies for r in from_raw.duplicate_rows(spark, base).collect())
    assert sum(r.copies - 1 for r in listed if r.rule == "repeated_row") == surplus
