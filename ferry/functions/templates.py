"""Conversion templates carried in column comments.

A comment is a template when it holds ``%I`` or ``%s``; both stand for the
column, ``%%`` is a literal percent sign, and any other comment is prose.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from ferry.functions.identifiers import quote


def render_template(comment: str | None, column: str) -> str | None:
    """SQL text of the template with the column filled in, or None for prose."""
    if not comment:
        return None
    out: list[str] = []
    placeholder = False
    i = 0
    while i < len(comment):
        ch = comment[i]
        nxt = comment[i + 1] if i + 1 < len(comment) else ""
        if ch == "%" and nxt == "%":
            out.append("%")
            i += 2
        elif ch == "%" and nxt in ("I", "s"):
            out.append(quote(column))
            placeholder = True
            i += 2
        else:
            out.append(ch)
            i += 1
    return "".join(out) if placeholder else None


@contextmanager
def _lenient(spark: SparkSession):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def lenient_select(df: DataFrame, *columns: Column) -> DataFrame:
    """``df.select(*columns)`` where casts in templates give NULL instead of failing.

    Expressions are parsed, and casts take their failure mode, when a select
    uses them. The result keeps giving NULL for unparseable input however the
    session is set later. Callers detect conversion failures as non-NULL input
    with NULL output.
    """
    with _lenient(df.sparkSession):
        return df.select(*columns)
