"""Column operators: align to the target, convert by template, cast with checks.

All of them are one ``select`` over the input, so they stay inside whole-stage
code generation and never add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.booleans import boolean_text_invalid, parse_boolean_text
from ferry.functions.casting import checked_cast
from ferry.functions.identifiers import col
from ferry.functions.templates import lenient_select, render_template
from ferry.spec import TableDecl

CONV = "__conv__"  # prefix of per-column conversion failure flags
LONG = "__len__"  # prefix of per-column over-length flags


class MissingColumns(ValueError):
    """Target columns that the source does not have."""


def _as_decl(target: TableDecl | T.StructType) -> TableDecl:
    return target if isinstance(target, TableDecl) else TableDecl.from_schema("target", target)


def align_columns(df: DataFrame, target: TableDecl | T.StructType,
                  allow_missing: bool = False) -> DataFrame:
    """Project ``df`` onto the target's columns, by exact name, in target order.

    Source-only columns are dropped; values and types are left alone. A target
    column the source lacks is an error unless ``allow_missing``, which fills
    it with NULL of the declared type.
    """
    decl = _as_decl(target)
    have = set(df.columns)
    missing = [c.name for c in decl.columns if c.name not in have]
    if missing and not allow_missing:
        raise MissingColumns(f"source lacks target columns {missing}")
    return df.select(*[
        col(c.name) if c.name in have else F.lit(None).cast(c.spark_type).alias(c.name)
        for c in decl.columns
    ])


def templates_of(df: DataFrame, source: TableDecl | None = None,
                 use_comments: bool = True) -> dict[str, str]:
    """Conversion SQL per source column, from declared or stored comments.

    Only comments holding ``%I`` or ``%s`` count; prose is ignored. Pass
    ``use_comments=False`` to turn comment templates off entirely.
    """
    if not use_comments:
        return {}
    out = {}
    for f in df.schema.fields:
        comment = None
        if source is not None and source.column(f.name) is not None:
            comment = source.column(f.name).comment
        if comment is None:
            comment = (f.metadata or {}).get("comment")
        sql = render_template(comment, f.name)
        if sql is not None:
            out[f.name] = sql
    return out


def convert_columns(spark: SparkSession, df: DataFrame,
                    templates: dict[str, str]) -> DataFrame:
    """Replace each templated column by its template's value, in source order.

    Templates see the stored values. Unparseable input becomes NULL; use
    :func:`conversion_failed` to find it.
    """
    return lenient_select(df, *[
        F.expr(templates[c]).alias(c) if c in templates else col(c) for c in df.columns
    ])


def conversion_failed(spark: SparkSession, templates: dict[str, str]) -> dict[str, Column]:
    """Per templated column: non-NULL input that converts to NULL, for use in a lenient select."""
    return {c: col(c).isNotNull() & F.expr(sql).isNull()
            for c, sql in templates.items()}


def convert_booleans(df: DataFrame, target: TableDecl | T.StructType,
                     on_invalid: str = "error") -> DataFrame:
    """Turn text columns whose target column is boolean into booleans.

    Unknown spellings raise at run time (``on_invalid="error"``) or become
    NULL (``"null"``).
    """
    decl = _as_decl(target)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        tcol = decl.column(c)
        if (tcol is not None and isinstance(tcol.spark_type, T.BooleanType)
                and isinstance(types[c], T.StringType)):
            value = parse_boolean_text(col(c))
            if on_invalid == "error":
                value = F.when(boolean_text_invalid(col(c)),
                               F.raise_error(F.concat(F.lit(f"not boolean text in {c}: "), col(c)))
                               ).otherwise(value)
            out.append(value.alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def conform(spark: SparkSession, df: DataFrame, target: TableDecl,
            source: TableDecl | None = None, allow_missing: bool = True,
            keep: tuple[str, ...] = (), use_comments: bool = True) -> DataFrame:
    """Source rows converted, cast and aligned to the target, with failure flags.

    Output: the target's columns in target order, then ``__conv__<col>`` for
    every column that is converted or cast (true where that failed) and
    ``__len__<col>`` for every column with a declared maximum length, then the
    ``keep`` columns unchanged (renamed ``__keep__<col>``).
    """
    templates = templates_of(df, source, use_comments)
    failed_tpl = conversion_failed(spark, templates)
    have = set(df.columns)
    missing = [c.name for c in target.columns if c.name not in have]
    if missing and not allow_missing:
        raise MissingColumns(f"source lacks target columns {missing}")

    # Step 1: templates over the stored values (one projection).
    stage1 = lenient_select(
        df, *[(F.expr(templates[c]).alias(c) if c in templates else col(c))
          for c in df.columns],
        *[failed_tpl[c].alias(CONV + c) for c in templates],
    )
    types = {f.name: f.dataType for f in stage1.schema.fields}

    # Step 2: cast to the declared types, with length checks.
    values, flags = [], []
    for c in target.columns:
        if c.name not in have:
            values.append(F.lit(None).cast(c.spark_type).alias(c.name))
            continue
        src_type = types[c.name]
        value, failed = checked_cast(col(c.name), src_type, c.spark_type)
        conv_flag = failed
        if c.name in templates:
            conv_flag = conv_flag | col(CONV + c.name)
        if src_type != c.spark_type or c.name in templates:
            flags.append(conv_flag.alias(CONV + c.name))
        if c.char_max is not None:
            too_long = F.coalesce(F.length(value.cast("string")) > F.lit(c.char_max), F.lit(False))
            flags.append(too_long.alias(LONG + c.name))
            value = F.when(too_long, F.lit(None).cast(c.spark_type)).otherwise(value)
        values.append(F.when(conv_flag, F.lit(None).cast(c.spark_type)).otherwise(value).alias(c.name))
    kept = [col(k).alias("__keep__" + k) for k in keep]
    return stage1.select(*values, *flags, *kept)


def failed_columns(conformed: DataFrame, names: list[str] | None = None) -> Column:
    """Sorted array of the columns whose conversion, cast or length check failed."""
    fields = set(conformed.columns)
    cols = sorted({c[len(CONV):] for c in fields if c.startswith(CONV)}
                  | {c[len(LONG):] for c in fields if c.startswith(LONG)})
    if names is not None:
        cols = [c for c in cols if c in names]
    parts = []
    for c in cols:
        flag = F.lit(False)
        if CONV + c in fields:
            flag = flag | col(CONV + c)
        if LONG + c in fields:
            flag = flag | col(LONG + c)
        parts.append(F.when(flag, F.lit(c)))
    if not parts:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*parts))


def target_columns(conformed: DataFrame) -> list[str]:
    """The payload columns of a conformed frame, without flags or kept columns."""
    return [c for c in conformed.columns if not c.startswith("__")]


def cast_to_target(spark: SparkSession, df: DataFrame, target: TableDecl,
                   source: TableDecl | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Converted rows cast to the target's types plus a sorted ``failed`` array.

    A failing value is NULL; ``failed`` names every column that overflowed,
    failed to parse or exceeded its declared length, and is empty when all fit.
    A template that gives NULL for a value counts as a failure to parse it.
    """
    conformed = conform(spark, df, target, source, allow_missing=True, keep=keep)
    return conformed.select(*[col(c) for c in target_columns(conformed)],
                            *[col("__keep__" + k).alias(k) for k in keep],
                            failed_columns(conformed).alias("failed"))
