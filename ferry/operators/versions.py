"""Compare two versions of a table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.identifiers import col


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two versions with the same columns and a unique ``key``.

    A key whose values differ gives a row for each version, one found in a single version gives
    that row. Output: ``key``, version (``before`` or ``after``), changed (the sorted names of the
    differing columns, empty for a key in one version only) and the other columns. Two NULLs are
    equal. Equal rows are dropped right after the one join by key.
    """
    values = [c for c in before.columns if c != key]
    pack = lambda df, name: df.select(col(key), F.struct(*[col(c) for c in values]).alias(name))
    both = pack(before, "before").join(pack(after, "after"), key, "full_outer")
    differs = [F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), F.lit(c)) for c in sorted(values)]
    single = F.col("before").isNull() | F.col("after").isNull()
    changed = F.when(single, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    versions = F.array(*[F.struct(F.lit(v).alias("version"), F.col(v).alias("row")) for v in ("before", "after")])
    found = (both.withColumn("changed", changed).where(single | (F.size("changed") > 0))
             .select(col(key), "changed", F.explode(versions).alias("v")).where("v.row IS NOT NULL"))
    return found.select(col(key), F.col("v.version").alias("version"), "changed",
                        *[F.col("v.row")[c].alias(c) for c in values])
