"""Small helpers to build Spark SQL expression text.

Large expressions (the text normaliser, timestamp parsing) are written as SQL
text and parsed once on the JVM. Built from Python column objects they would
cost one driver round trip per literal and per function call, which is what
dominates job construction for wide cleaning jobs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


class Sql(str):
    """A piece of Spark SQL expression text (as opposed to a column name)."""


def ident(name: str) -> Sql:
    """A quoted column reference."""
    return Sql("`" + name.replace("`", "``") + "`")


def arg(c) -> Sql:
    """SQL text of a column name or an Sql fragment."""
    if isinstance(c, Sql):
        return c
    if isinstance(c, str):
        return ident(c)
    raise TypeError("expected a column name or Sql text, got " + type(c).__name__)


def literal(value) -> Sql:
    """A SQL literal for a Python str, int, float, bool or None."""
    if value is None:
        return Sql("NULL")
    if isinstance(value, bool):
        return Sql("TRUE" if value else "FALSE")
    if isinstance(value, (int, float)):
        return Sql(repr(value))
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return Sql("'" + text + "'")


def in_list(values) -> Sql:
    return Sql("(" + ", ".join(literal(v) for v in values) + ")")


def let_sql(name: str, value, body) -> Sql:
    """``body`` applied to ``value``, which is computed once per row however often ``body`` names it.

    Catalyst repeats an expression at each place that names it, and inside the
    branches of a CASE it computes every one of them. ``name`` must not be a
    column or an enclosing name that ``body`` reads. Lambdas are interpreted,
    not compiled, so a plain column, which costs nothing to repeat, gets none:
    rules that run on every row should be given columns.
    """
    value = arg(value)
    if re.fullmatch(r"`[^`]+`|\w+", value):
        return Sql(body(value))
    return Sql(f"transform(array({value}), {name} -> {body(Sql(name))})[0]")


def column(text: str) -> Column:
    return F.expr(text)
