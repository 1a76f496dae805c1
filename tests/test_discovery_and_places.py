"""Baskets, ranks, buyers, keys, inclusions, places, versions and changes against plain Python."""

import datetime as dt
import math
import re
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from marketlake import from_raw, schemas
from marketlake.operators.ranks import competition_ranks
from marketlake.plans import buyers, changes, discovery, geography, history


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    base = f"{data_dir}/{request.param}"
    clean = bf.clean_all(base)
    return base, clean, bf.fact(clean)


def _some(v):
    return None if v is None or v != v else v


def _english(clean):
    products = bf.dim_product(clean)
    return {p: _some(c) for p, c in zip(products["product_id"], products["product_category_name_english"])}


def test_basket_pairs(spark, case):
    base, clean, fact = case
    english, baskets = _english(clean), defaultdict(set)
    for f in fact.itertuples():
        baskets[f.order_id] |= {english.get(f.product_id)}
    single = Counter(c for b in baskets.values() for c in b - {None})
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b - {None}), 2))
    got = {(r.category_a, r.category_b): r for r in from_raw.basket_pairs(spark, base).collect()}
    assert {k: r.orders for k, r in got.items()} == pairs
    for (a, b), r in got.items():
        assert math.isclose(r.support, r.orders / len(baskets))
        assert math.isclose(r.lift, r.orders * len(baskets) / (single[a] * single[b]))


def test_seller_rank_changes(spark, case):
    base, _, fact = case
    revenue = defaultdict(lambda: defaultdict(Decimal))
    for f in fact.itertuples():
        if not pd.isna(f.order_purchase_timestamp):
            revenue[f.order_purchase_timestamp.year * 12 + f.order_purchase_timestamp.month - 1][f.seller_id] += f.total_item_value
    ranks = {m: {s: 1 + sum(o > v for o in own.values()) for s, v in own.items()} for m, own in revenue.items()}
    wanted = set()
    for m, own in revenue.items():
        for s, v in own.items():
            before = ranks.get(m - 1, {}).get(s)
            wanted.add((f"{m // 12:04d}-{m % 12 + 1:02d}", s, v, ranks[m][s], before, None if before is None else before - ranks[m][s]))
    assert {tuple(r) for r in from_raw.seller_rank_changes(spark, base).collect()} == wanted


def test_ranks_with_ties_over_many_ranges(spark):
    rows = [("x" if i % 3 else "y", i * i % 17) for i in range(400)]
    got = competition_ranks(spark.createDataFrame(rows, "g string, v int").repartition(7), ["g"], "v").collect()
    assert sorted(map(tuple, got)) == sorted((g, v, 1 + sum(h == g and w > v for h, w in rows)) for g, v in rows)


def test_stored_distinct_counts(spark, case):
    base, clean, fact = case
    person = {c.customer_id: _some(c.customer_unique_id) for c in clean["customers"].itertuples()}
    days = defaultdict(set)
    for f in fact.itertuples():
        if not pd.isna(f.order_purchase_timestamp) and person[f.customer_id] is not None:
            days[f.order_purchase_timestamp.date()].add(person[f.customer_id])

    def persons(first, last):
        return len(set().union(*(p for d, p in days.items() if first <= d <= last)))

    got = from_raw.stored_distinct_counts(spark, base).orderBy("date").collect()
    assert [r.date for r in got] == [min(days) + dt.timedelta(i) for i in range((max(days) - min(days)).days + 1)]
    for column, length in (("persons_1", 1), ("persons_7", 7), ("persons_30", 30), ("persons_to_date", 10_000)):
        exact = [persons(r.date - dt.timedelta(length - 1), r.date) for r in got]
        good = [abs(r[column] - n) <= max(1, 0.05 * n) for r, n in zip(got, exact)]
        assert sum(good) >= 0.95 * len(good)


def test_buyers_of_any_range_from_summaries(spark):
    """Made-up sales, added in two parts of which one is repeated."""
    path = f"{tempfile.mkdtemp(prefix='buyers-')}/days"
    customers = spark.range(3000).select(F.col("id").cast("string").alias("customer_id"), (F.col("id") % 1000).cast("string").alias("customer_unique_id"))
    sales = spark.range(3000).select(F.col("id").cast("string").alias("customer_id"), F.expr("date_add(date'2017-01-01', cast(id / 100 as int))").alias("purchase_date"))
    for part in (sales.where("purchase_date < '2017-01-20'"), sales.where("purchase_date > '2017-01-05'")):
        buyers.store_daily_buyers(part, customers, path)
    for start, end, exact in (("2017-01-01", "2017-01-05", 500), ("2017-01-04", "2017-01-20", 1000), (None, None, 1000), ("2019-01-01", None, 0)):
        assert abs(buyers.distinct_buyers(spark, path, start, end).first().persons - exact) <= 0.05 * exact


def test_key_discovery(spark, case):
    base = case[0]
    got = defaultdict(dict)
    for r in from_raw.key_discovery(spark, base).collect():
        got[r.table_name][r.key_columns] = r.null_rows
    for table, (name, columns) in schemas.RAW_TABLES.items():
        rows = {tuple(r) for r in bf.read(base, table)[list(columns)].itertuples(index=False) if any(v is not None for v in r)}
        keys = []
        for size in range(len(columns) + 1):
            for key in combinations(range(len(columns)), size):
                if not any(set(k) <= set(key) for k in keys) and len({tuple(r[i] for i in key) for r in rows}) == len(rows):
                    keys.append(key)
        wanted = {",".join(columns[i] for i in key): sum(any(r[i] is None for i in key) for r in rows) for key in keys}
        assert got[name] == (wanted if len(rows) > 1 else {})


def test_keys_of_tiny_tables(spark):
    def keys(rows):
        found = discovery.minimal_keys(spark.createDataFrame(rows, "a string, b string, c string"), ["a", "b", "c"])
        return None if found is None else sorted(map(tuple, found.collect()))

    long = "x" * 200
    assert keys([]) is None and keys([("1", None, None)] * 3 + [(None,) * 3]) is None
    assert keys([("1", "1", long), ("1", "2", long), ("2", "1", long + "y"), ("1", "1", None)]) == [("b,c", 1)]
    assert keys([(None, "1", "x"), (None, "2", "x"), ("1", "1", "x")]) == [("a,b", 2)]


def test_keys_of_tables_larger_than_the_first_search(spark, monkeypatch):
    """Made-up rows: a and b together tell them apart, except for one pair that only c does."""
    monkeypatch.setattr(discovery, "NEIGHBOURS", 20)
    rows = [(str(i // 20), str(i % 20), "x", None) for i in range(400)] + [("3", "3", "y", None)]
    found = discovery.minimal_keys(spark.createDataFrame(rows, "a string, b string, c string, d string"), list("abcd"))
    assert [tuple(r) for r in found.collect()] == [("a,b,c", 0)]


def test_only_digests_are_shuffled_to_find_keys(spark, monkeypatch, capsys):
    """Grouping the rows themselves for each set of columns takes many times the table's size."""
    rows = spark.createDataFrame([("1", "2")], "a string, b string")
    monkeypatch.setattr(type(rows), "collect", lambda df: df.explain() or [])
    discovery._agreements(rows, [frozenset([0])])
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert exchanges and not any("(a#" in line for line in exchanges)


def test_inclusion_discovery(spark, case):
    base = case[0]
    counts = {}
    for table, (name, columns) in schemas.RAW_TABLES.items():
        rows = bf.read(base, table)
        for c in columns:
            counts[f"{name}.{c}"] = Counter(v.strip() for v in rows[c] if v is not None and v.strip())
    wanted = set()
    for a, own in counts.items():
        for b, other in counts.items():
            common = own.keys() & other.keys()
            if a != b and common:
                wanted.add((a, b, own.total(), sum(own[v] for v in common), len(own), len(common)))
    assert {tuple(r) for r in from_raw.inclusion_discovery(spark, base).collect()} == wanted


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_city_spelling_repair(spark, case):
    base, clean, _ = case
    known = defaultdict(set)
    for r in from_raw.dim_zip_codes(spark, base).collect():
        known[r.state].add(r.city)
    people = Counter((_some(c), _some(s)) for t, w in (("customers", "customer"), ("sellers", "seller")) for c, s in zip(clean[t][f"{w}_city"], clean[t][f"{w}_state"]))
    wanted = set()
    for (city, state), n in people.items():
        if city is not None and state is not None:
            distance, name = min(((edits(city, k), k) for k in known[state] - {None}), default=(9, ""))
            wanted.add((city, state, name, distance, n) if distance <= 2 else (city, state, city, None, n))
    assert {tuple(r) for r in from_raw.city_spelling_repair(spark, base).collect()} == wanted


def test_repair_of_planted_typos(spark):
    """Made-up cities and misspellings."""
    places = spark.createDataFrame([("Santos", "SP"), ("Campinas", "SP"), ("Ita", "SC"), ("Itu", "SC"), (None, "SC"), ("Natal", None)], "city string, state string")
    people = [("Santoz", "SP"), ("antos", "SP"), ("Campiinnas", "SP"), ("Campiinnaas", "SP"), ("Santos", "RJ"), ("It", "SC"), ("I", "SC"), ("", "SC"), (None, "SP"), ("Santos", None)]
    got = {(r.city, r.state): (r.repaired_city, r.distance) for r in geography.city_spelling_repair(spark.createDataFrame(people, "city string, state string"), places).collect()}
    assert got == {("Santoz", "SP"): ("Santos", 1), ("antos", "SP"): ("Santos", 1), ("Campiinnas", "SP"): ("Campinas", 2), ("Campiinnaas", "SP"): ("Campiinnaas", None),
                   ("Santos", "RJ"): ("Santos", None), ("It", "SC"): ("Ita", 1), ("I", "SC"): ("Ita", 2), ("", "SC"): ("", None)}


def km(a, b):
    (x, u), (y, v) = ((math.radians(c) for c in p) for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((y - x) / 2) ** 2 + math.cos(x) * math.cos(y) * math.sin((v - u) / 2) ** 2))


def check_nearest(got, prefixes, sellers, places, k):
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: r.seller_rank):
        found[r.zip_code_prefix].append((r.seller_rank, r.seller_id, r.distance_km))
    placed = [(s, places[z]) for s, z in sellers if z in places]
    assert set(found) == ({p for p in prefixes if p in places} if placed else set())
    for prefix, own in found.items():
        best = sorted((round(km(places[prefix], at), 6), s) for s, at in placed)[:k]
        assert [(r, s) for r, s, _ in own] == [(i + 1, s) for i, (_, s) in enumerate(best)]
        assert np.allclose([d for *_, d in own], [d for d, _ in best], atol=1e-5)


def test_nearest_sellers(spark, case):
    base, clean, _ = case
    places = {r.zip_code_prefix: (r.avg_lat, r.avg_lng) for r in from_raw.dim_zip_codes(spark, base).collect()}
    sellers = [(s.seller_id, _some(s.seller_zip_code_prefix)) for s in clean["sellers"].itertuples()]
    check_nearest(from_raw.nearest_sellers(spark, base).collect(), set(clean["customers"]["customer_zip_code_prefix"]), sellers, places, 5)


def test_nearest_sellers_around_the_globe(spark):
    """Made-up places, some far from all others, at the poles and on both sides of the date line."""
    random = np.random.default_rng(5)
    places = {i: (float(random.uniform(-90, 90)), float(random.uniform(-180, 180))) for i in range(150)}
    places |= {200: (10.0, 179.9), 201: (10.0, -179.9), 202: (89.9, 0.0), 203: (89.9, 180.0), 204: (-20.0, -45.0), 205: (-20.0, -45.0)}
    sellers = [(f"s{i:03d}", int(z)) for i, z in enumerate(random.choice([*places], 120))] + [("far", 999), ("none", None)]
    zips = spark.createDataFrame([(z, *p) for z, p in places.items()], "zip_code_prefix long, avg_lat double, avg_lng double")
    customers = spark.createDataFrame([(z,) for z in [*places, 999, 204]] + [(None,)], "customer_zip_code_prefix long")
    frame = spark.createDataFrame(sellers, "seller_id string, seller_zip_code_prefix long")
    check_nearest(geography.nearest_sellers(customers, frame, zips, 4).collect(), set(places), sellers, places, 4)
    assert geography.nearest_sellers(customers, frame.limit(0), zips, 4).count() == 0
    assert geography.nearest_sellers(customers, frame.where("seller_zip_code_prefix < 20"), zips, 500).count() == len(places) * sum(z is not None and z < 20 for _, z in sellers)


def test_dimension_history(spark):
    """Made-up places over four exports; the third is added twice."""
    path = tempfile.mkdtemp(prefix="history-")
    schema = "dimension string, id string, city string, state string, zip_code_prefix long"
    exports = [("2017-01-01", [("a", "X", "SP", 1), ("b", None, None, None), ("c", "Z", "RJ", 3)]), ("2017-02-01", [("a", "Y", "SP", 1), ("b", None, None, None)]),
               ("2017-03-01", [("a", "Y", "SP", 1), ("c", "Z", "RJ", 3), ("d", "D", "RJ", 4)]), ("2017-03-01", None), ("2017-04-01", [("a", "X", "SP", 1), ("d", "D", "RJ", 4)])]
    for date, rows in exports:
        rows = rows or exports[2][1]
        history.add_export(spark, path, spark.createDataFrame([("seller", *r) for r in rows], schema), date)
    versions = history.dimension_versions(spark, path)
    got = sorted((r.id, f"{r.valid_from:%m}", r.valid_to and f"{r.valid_to:%m}", r.city) for r in versions.collect())
    assert got == [("a", "01", "02", "X"), ("a", "02", "04", "Y"), ("a", "04", None, "X"), ("b", "01", "03", None), ("c", "01", "02", "Z"), ("c", "03", "04", "Z"), ("d", "03", None, "D")]
    days = ["2016-12-31", "2017-01-01", "2017-01-31", "2017-02-01", "2017-05-05", None]
    fact = spark.createDataFrame([("x", "a", d) for d in days], "customer_id string, seller_id string, purchase_date string").withColumn("purchase_date", F.to_date("purchase_date"))
    items = {(r.id, f"{r.valid_from:%m}"): r["items"] for r in history.sales_by_version(versions, fact).collect()}
    assert {k: n for k, n in items.items() if n} == {("a", "01"): 2, ("a", "02"): 1, ("a", "04"): 1} and len(items) == 7


def test_export_changes(spark):
    """Made-up rows of two exports: copies, null keys and values that contain the separator."""
    old = [("1", "a"), ("1", "a"), ("2", "b"), (None, "c"), ("4", None), ("5", "x|y"), ("6", "z")]
    new = [("1", "a"), ("2", "B"), (None, "c"), (None, "c"), ("3", "n"), ("5", "x|y"), ("6", "z")]
    tables = [spark.createDataFrame(rows, "k string, v string") for rows in (old, new)]
    got = {(r.record, r.change, r.copies) for r in changes.table_changes(*tables, ["k", "v"], ["k"]).collect()}
    assert got == {("1|a", "changed", -1), ("2|b", "changed", -1), ("2|B", "changed", 1), ("|c", "changed", 1), ("4|", "deleted", -1), ("3|n", "inserted", 1)}
    back = {(r.record, r.copies) for r in changes.table_changes(*tables[::-1], ["k", "v"], ["k"]).collect()}
    assert back == {(r, -n) for r, _, n in got}
    assert changes.table_changes(tables[0], tables[0], ["k", "v"], ["k"]).count() == 0


def test_changes_shuffle_each_record_once(spark):
    """Made-up rows."""
    tables = [spark.createDataFrame(rows, "k string, v string") for rows in ([("1", "a")], [("2", "b")])]
    plan = changes.table_changes(*tables, ["k", "v"], ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(record") == 1


def test_installment_mix(spark, case):
    base, clean, fact = case
    ticket, orders = defaultdict(Decimal), {o.order_id: o.order_purchase_timestamp for o in clean["orders"].itertuples()}
    for f in fact.itertuples():
        ticket[f.order_id] += f.total_item_value
    groups = defaultdict(list)
    for p in clean["payments"].itertuples():
        if not pd.isna(orders[p.order_id]):
            band = max(e for e in (0, 50, 100, 200, 500) if e <= ticket[p.order_id]) if p.order_id in ticket else None
            groups[orders[p.order_id].strftime("%Y-%m"), _some(p.payment_type), band].append((p.payment_value, _some(p.payment_installments)))
    got = {(r.year_month, r.payment_type, r.band_from): r for r in from_raw.installment_mix(spark, base).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        known = [n for _, n in rows if n is not None]
        assert (got[key].payments, got[key].payment_value) == (len(rows), sum(v for v, _ in rows))
        assert got[key].mean_installments == (pytest.approx(sum(known) / len(known)) if known else None)


def test_price_outliers(spark, case):
    base, clean, fact = case
    english, prices = _english(clean), defaultdict(list)
    for f in fact.itertuples():
        prices[english.get(f.product_id)].append(float(f.price))
    bounds = {}
    for c, own in prices.items():
        low, high = np.quantile(own, [0.25, 0.75])
        bounds[c] = low - 1.5 * (high - low), high + 1.5 * (high - low)
    wanted = {(f.order_id, _some(f.order_item_id), english.get(f.product_id)) for f in fact.itertuples()
              if not bounds[english.get(f.product_id)][0] - 1e-9 <= float(f.price) <= bounds[english.get(f.product_id)][1] + 1e-9}
    got = from_raw.price_outliers(spark, base).collect()
    assert {(r.order_id, r.order_item_id, r.category) for r in got} == wanted and len(got) == len(wanted)
    assert all(np.allclose((r.lower_bound, r.upper_bound), bounds[r.category]) for r in got)


def test_review_phrases(spark, case):
    base, clean, _ = case
    scores = defaultdict(list)
    for r in clean["reviews"].itertuples():
        found = set()
        for text in (_some(r.review_comment_title), _some(r.review_comment_message)):
            words = re.findall("[a-z0-9]+", (text or "").lower())
            found |= {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
        for phrase in found:
            scores[phrase].append(int(r.review_score))
    got = {r.phrase: (r.reviews, r.mean_score) for r in from_raw.review_phrases(spark, base).collect()}
    assert got.keys() == scores.keys()
    assert all(n == len(scores[p]) and math.isclose(mean, sum(scores[p]) / n) for p, (n, mean) in got.items())
