"""Casts to a declared target type that report failures instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.booleans import boolean_text_invalid, parse_boolean_text

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def checked_cast(c: Column, source: T.DataType, target: T.DataType,
                 char_max: int | None = None) -> tuple[Column, Column]:
    """(value, failed) for casting ``c`` from ``source`` to ``target``.

    value is NULL where the cast fails; failed is true exactly there. NULL
    input gives NULL and never fails. Numbers are rounded before narrowing to
    an integer type, as a database insert would; text over ``char_max``
    characters fails.
    """
    if source == target:
        value = c
    elif isinstance(target, T.BooleanType) and isinstance(source, T.StringType):
        value = parse_boolean_text(c)
    elif isinstance(target, _INTEGRAL) and isinstance(source, T.DecimalType):
        value = F.round(c, 0).try_cast(target)
    elif isinstance(target, _INTEGRAL) and isinstance(source, _FRACTIONAL):
        value = F.bround(c, 0).try_cast(target)
    else:
        value = c.try_cast(target)
    if isinstance(target, T.BooleanType) and isinstance(source, T.StringType):
        failed = boolean_text_invalid(c)
    else:
        failed = c.isNotNull() & value.isNull()
    if char_max is not None:
        failed = failed | F.coalesce(F.length(value.cast("string")) > F.lit(char_max), F.lit(False))
    return F.when(failed, F.lit(None).cast(target)).otherwise(value), failed
