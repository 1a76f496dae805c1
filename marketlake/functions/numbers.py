"""Numeric parsing of raw text columns, as native Spark expressions.

``*_sql`` functions return SQL text for composition; the plain functions
return Columns. Arguments are column names or ``Sql`` fragments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.sqltext import Sql, arg, column, let_sql
from marketlake.functions.text import WHITESPACE_CLASS

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a bare fraction), optional exponent. Commas, currency signs,
# NaN and infinity do not match.
DECIMAL_PATTERN = "[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decimal_text_sql(c) -> Sql:
    """The trimmed text when it is a plain decimal number, else the empty string."""
    return Sql(f"regexp_extract({arg(c)}, '^{WHITESPACE_CLASS}*({DECIMAL_PATTERN}){WHITESPACE_CLASS}*$', 1)")


def parse_number_sql(c) -> Sql:
    """Text to double; null unless the trimmed text is a plain decimal number that a double can hold."""
    d = f"try_cast({_decimal_text_sql(c)} AS DOUBLE)"
    return Sql(f"CASE WHEN abs({d}) < double('Infinity') THEN {d} END")


def parse_decimal_sql(c, precision: int = 38, scale: int = 18) -> Sql:
    """Text to an exact decimal; null unless it is a plain decimal number.

    Parsing the text directly as a decimal keeps money and long whole numbers
    exact (no binary floating point in between).
    """
    return Sql(f"try_cast({_decimal_text_sql(c)} AS DECIMAL({precision},{scale}))")


def parse_whole_sql(c) -> Sql:
    """Text to a long when it denotes a whole number ('1', '1.0', '1e3'); else null."""
    d = parse_decimal_sql(c)
    return Sql(f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END")


def within_sql(c, bounds) -> Sql:
    """True when ``c`` lies inside ``bounds`` = (low, high, low_incl, high_incl)."""
    c = arg(c)
    low, high, low_incl, high_incl = bounds
    return Sql(f"({c} {'>=' if low_incl else '>'} {low!r} AND {c} {'<=' if high_incl else '<'} {high!r})")


def keep_within_sql(c, bounds) -> Sql:
    """The value when inside ``bounds``, else null."""
    return let_sql("_bounded", c, lambda value: Sql(f"CASE WHEN {within_sql(value, bounds)} THEN {value} END"))


def to_money_sql(c, bounds=None) -> Sql:
    """Raw money text to decimal(18,2); null for junk or out of bounds.

    The bound is checked on the value as written, which is then rounded half
    away from zero to cents.
    """
    money = f"try_cast(round({parse_decimal_sql(c)}, 2) AS DECIMAL(18,2))"
    return Sql(money if bounds is None else f"CASE WHEN {within_sql(parse_number_sql(c), bounds)} THEN {money} END")


def parse_number(c) -> Column:
    return column(parse_number_sql(c))


def parse_whole(c) -> Column:
    return column(parse_whole_sql(c))


def within(c, bounds) -> Column:
    """Column version of ``within_sql`` that also accepts a Column."""
    if isinstance(c, (str, Sql)):
        return column(within_sql(c, bounds))
    low, high, low_incl, high_incl = bounds
    lo = c >= low if low_incl else c > low
    hi = c <= high if high_incl else c < high
    return lo & hi


def keep_within(c, bounds) -> Column:
    if isinstance(c, (str, Sql)):
        return column(keep_within_sql(c, bounds))
    return F.when(within(c, bounds), c)


def to_money(c, bounds=None) -> Column:
    return column(to_money_sql(c, bounds))


def round_half_away(numerator, denominator, places: int, numerator_scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``places``, exactly.

    ``numerator`` is a decimal with at most ``numerator_scale`` places (money
    has 2, counts 0) and ``denominator`` a whole number. Both are turned into
    integers and divided with integer arithmetic, so no intermediate rounding
    can move a value across a half. Null when the denominator is 0 or null.
    """
    a = F.abs((_col(numerator) * (10 ** numerator_scale)).cast("decimal(38,0)")) * (10 ** places)
    b = F.abs(_col(denominator).cast("decimal(38,0)")) * (10 ** numerator_scale)
    top = a * 2 + b
    units = (top - F.pmod(top, b * 2)) / (b * 2)
    negative = (_col(numerator) < 0) != (_col(denominator) < 0)
    signed = F.when(negative, -units).otherwise(units).cast("decimal(38,0)")
    return F.when(_col(denominator) != 0, signed / (10 ** places))
