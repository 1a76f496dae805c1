"""Column functions and row operators on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from marketlake import schemas
from marketlake.functions.numbers import parse_number, parse_whole, round_half_away, to_money
from marketlake.functions.text import normalize_text, normalize_text_sql, recode, title_case, title_case_sql
from marketlake.functions.timestamps import parse_timestamp
from marketlake.operators.modes import impute_by_mode
from marketlake.operators.rows import drop_exact_copies, keep_first
from marketlake.operators.quantiles import exact_quantiles


def _map(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r.out for r in df.select(fn("v").alias("out")).collect()]


def test_normalize_text(spark):
    values = [" SÃ£o\tPaulo ", "São Paulo", "n/a", "NÃ³ne", "   ", "😀", "nÃ£n", "a  b\nc", "ﬁne", None]
    assert _map(spark, values, normalize_text) == [
        "Sao Paulo", "So Paulo", None, None, None, None, "nan", "a b c", "ne", None]


def test_trailing_line_breaks_are_white_space(spark):
    assert _map(spark, ["Sao Paulo\n", "NA\r\n", "\u2003a\u3000"], normalize_text) == ["Sao Paulo", None, "a"]


def test_title_case(spark):
    assert _map(spark, ["santa d'oeste", "mogi-mirim", "SAO PAULO", "3rd ave", None], title_case) == [
        "Santa D'Oeste", "Mogi-Mirim", "Sao Paulo", "3Rd Ave", None]


def test_each_step_of_a_text_rule_is_computed_once():
    assert title_case_sql(normalize_text_sql("c")).count("ISO-8859-1") == 1


def test_parse_timestamp(spark):
    values = ["2017-04-03 10:00:00", "03/04/2017 10:00", "2017-04-03T10:00:05", "2017-04-03",
              "31/02/2017", "15/13/2017", "??", "2017-04-03 24:00:00", " 01/01/2018 ", None]
    assert _map(spark, values, parse_timestamp) == [
        dt.datetime(2017, 4, 3, 10), dt.datetime(2017, 4, 3, 10), dt.datetime(2017, 4, 3, 10, 0, 5),
        dt.datetime(2017, 4, 3), None, None, None, None, dt.datetime(2018, 1, 1), None]


def test_numbers(spark):
    values = [" 12.50 ", "-1", "abc", "1e3", "R$ 45,00", "1.234,56", "NaN", "01310", "1310.0", "3.5"]
    assert _map(spark, values, parse_number) == [12.5, -1.0, None, 1000.0, None, None, None, 1310.0, 1310.0, 3.5]
    assert _map(spark, values, parse_whole) == [None, -1, None, 1000, None, None, None, 1310, 1310, None]
    assert _map(spark, ["1e999", "-1e999", "9007199254740993", "9223372036854775807", "1e30"], parse_number)[:2] == [None, None]
    assert _map(spark, ["9007199254740993", "9223372036854775807", "1e30", "0.5e1"], parse_whole) == [
        9007199254740993, 9223372036854775807, None, 5]
    tiny = _map(spark, ["0.000000000001", "0"], lambda c: to_money(c, (0, 50000, False, True)))
    assert tiny == [Decimal("0.00"), None]
    money = _map(spark, ["0", "50000", "50000.01", "-1", "10.005"], lambda c: to_money(c, (0, 50000, True, True)))
    assert money == [Decimal("0.00"), Decimal("50000.00"), None, None, Decimal("10.01")]


def test_recode_single_pass(spark):
    assert _map(spark, ["a", "b", "x", "y"], lambda c: recode(c, {"a": "b", "b": "c", "x": None})) == [
        "b", "c", None, "y"]


def test_round_half_away(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 4), (Decimal("-2.50"), 2), (Decimal("7"), 3),
                                (Decimal("1"), 0)], "n decimal(18,2), d long")
    got = [r.r for r in df.select(round_half_away("n", "d", 2).alias("r")).collect()]
    assert [None if g is None else float(g) for g in got] == [2.5, -1.25, 2.33, None]


def _order(i):
    return Row(file="f", row=i)


def test_keep_first_and_copies(spark):
    rows = [("k1", "late", _order(5)), ("k1", "early", _order(1)), (None, "n1", _order(2)),
            (None, "n2", _order(0)), ("k2", "x", _order(3)), ("k2", "x", _order(4))]
    df = spark.createDataFrame(rows, f"k string, v string, {schemas.ORDER_COLUMN} struct<file:string,row:long>")
    first = {r.k: r.v for r in keep_first(df, ["k"]).collect()}
    assert first == {"k1": "early", None: "n2", "k2": "x"}
    copies = drop_exact_copies(df, ["k", "v"]).collect()
    assert len(copies) == 5


def test_impute_by_mode(spark):
    # A city with zips 200, 100 and a null; a state-only fallback; a null state.
    rows = [("c1", "SP", 200), ("c1", "SP", 100), ("c1", "SP", None), ("c2", "SP", None),
            ("c3", "RJ", 300), (None, "RJ", None), ("c4", None, None)]
    df = spark.createDataFrame(rows, "city string, state string, zip long")
    got = sorted((r.city or "", r.state or "", r.zip) for r in impute_by_mode(df, "zip", "city", "state").collect())
    assert got == sorted([("c1", "SP", 200), ("c1", "SP", 100), ("c1", "SP", 100), ("c2", "SP", 100),
                          ("c3", "RJ", 300), ("", "RJ", 300), ("c4", "", None)])


def test_exact_quantiles(spark):
    import numpy as np
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    rows = [("a", v) for v in values] + [("b", 7.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "x", partitions=3).collect()}
    assert got["a"] == tuple(float(np.quantile(values, p)) for p in (0.25, 0.5, 0.75))
    assert got["b"] == (7.0, 7.0, 7.0)
    assert "c" not in got


def test_first_copy_survives_after_parent_filter(spark):
    from marketlake.plans.cleaning import clean_orders
    order = f"{schemas.ORDER_COLUMN} struct<file:string,row:long>"
    cols = ", ".join(f"{c} string" for c in schemas.raw_columns("orders"))
    # Made-up ids: the first copy has an unknown customer, the second a known one.
    raw = spark.createDataFrame([
        ("o1", "unknown", "delivered", "2017-01-10 10:00:00", "2017-01-08 00:00:00", "2017-01-09 00:00:00",
         "2017-01-07 00:00:00", None, None, _order(0)),
        ("o1", "c1", "delivered", "2017-01-10 10:00:00", "2017-01-08 00:00:00", "2017-01-09 00:00:00",
         "2017-01-07 00:00:00", None, None, _order(1)),
    ], f"{cols}, {order}")
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    (row,) = clean_orders(raw, customers).collect()
    assert row.customer_id == "c1"
    assert row.order_approved_at == dt.datetime(2017, 1, 10, 10)
    assert row.order_delivered_carrier_date is None
    assert row.order_delivered_customer_date == dt.datetime(2017, 1, 7)


def test_rules_on_columns_are_compiled():
    """Spark interprets lambdas; rules that run on every row need none when their value is a column."""
    from marketlake.functions import numbers, text, timestamps
    for rule in (text.title_case_sql("city"), text.in_domain_sql("state", ("SP", "RJ")), numbers.keep_within_sql("zip", (0, 9, True, True)),
                 timestamps.within_period_sql("bought", ("2016-01-01 00:00:00", "2018-12-31 00:00:00"))):
        assert "->" not in rule
