"""Timestamp parsing of raw text, independent of the session time zone.

Accepted forms, tried in this order on the trimmed text:

    yyyy-MM-dd HH:mm:ss, yyyy-MM-dd HH:mm, yyyy-MM-dd'T'HH:mm:ss, yyyy-MM-dd,
    dd/MM/yyyy HH:mm:ss, dd/MM/yyyy HH:mm, dd/MM/yyyy

Dates are always read day first. The whole text must match; missing time
parts are zero; impossible dates give null. Day-first dates are turned round, and a
text of an accepted form is cast to timestamp_ntz: the cast returns null
for impossible calendar dates and never consults a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column

from marketlake.functions.sqltext import Sql, arg, column, let_sql
from marketlake.functions.text import WHITESPACE_CLASS

_DAY_FIRST = "([0-9]{2})/([0-9]{2})/([0-9]{4})( [0-9:]+)?"
# Year 0 is not a calendar year here.
_YEAR_FIRST = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}(?::[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})?"


def parse_timestamp_sql(c) -> Sql:
    """Raw text to timestamp_ntz under the accepted forms; otherwise null.

    The matched text is cast without any time zone; the cast rejects
    impossible dates and clock values.
    """
    text = f"regexp_replace({arg(c)}, '^{WHITESPACE_CLASS}*{_DAY_FIRST}{WHITESPACE_CLASS}*$', '$3-$2-$1$4')"
    text = f"CASE WHEN contains({arg(c)}, '/') THEN {text} ELSE {arg(c)} END"
    return Sql(f"try_cast(regexp_extract({text}, '^{WHITESPACE_CLASS}*({_YEAR_FIRST}){WHITESPACE_CLASS}*$', 1) AS TIMESTAMP_NTZ)")


def ntz_literal_sql(value) -> Sql:
    """A timestamp_ntz literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text."""
    if hasattr(value, "strftime"):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return Sql(f"CAST('{value}' AS TIMESTAMP_NTZ)")


def within_period_sql(c, period) -> Sql:
    """The timestamp when inside the closed ``period`` = (start, end), else null."""
    start, end = period
    return let_sql("_moment", c, lambda t: Sql(f"CASE WHEN {t} >= {ntz_literal_sql(start)} AND {t} <= {ntz_literal_sql(end)} THEN {t} END"))


def parse_timestamp(c) -> Column:
    return column(parse_timestamp_sql(c))


def within_period(c, period) -> Column:
    return column(within_period_sql(c, period))
