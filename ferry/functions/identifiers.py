"""Identifier quoting: reserved words and mixed case must reach Spark intact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that never mistakes ``limit`` or ``a.b`` for syntax."""
    return F.col(quote(name))
