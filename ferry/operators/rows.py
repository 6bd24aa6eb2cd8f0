"""Row operators: condition, high-water mark, key-modulo parts, counts, next batch."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.identifiers import col


class BadCondition(ValueError):
    """A configured condition that is no valid boolean expression."""


def condition_column(df: DataFrame, sql: str | None) -> Column | None:
    """The condition as one parenthesised predicate, checked against ``df``.

    Wrapping in parentheses keeps a bare ``OR`` from escaping the part and
    mark predicates and turns stray words into parse errors.
    """
    if sql is None or not sql.strip():
        return None
    try:
        pred = F.expr(f"({sql})")
        dtype = df.select(pred.alias("c")).schema["c"].dataType
    except Exception as exc:  # parse or analysis error from Spark
        raise BadCondition(f"invalid condition {sql!r}: {exc}") from exc
    if not isinstance(dtype, (T.BooleanType, T.NullType)):
        raise BadCondition(f"condition {sql!r} is {dtype.simpleString()}, not boolean")
    return pred


def filter_condition(df: DataFrame, sql: str | None) -> DataFrame:
    """Rows where the condition is true; false and NULL drop the row."""
    pred = condition_column(df, sql)
    return df if pred is None else df.where(pred)


def part_of(key: str, parts: int) -> Column:
    """Non-negative remainder of the key, 0..parts-1 even for negative keys."""
    if parts < 1:
        raise ValueError("parts must be at least 1")
    if parts == 1:
        return F.lit(0)
    return F.pmod(col(key), F.lit(parts)).cast("int")


def split_modulo(df: DataFrame, key: str, parts: int, part: int | None = None) -> DataFrame:
    """Tag rows with their part, or keep only ``part`` when it is given.

    ``parts == 1`` adds no predicate, so nothing blocks pushdown.
    """
    tagged = df.withColumn("part", part_of(key, parts))
    if part is None:
        return tagged
    if parts == 1:
        return tagged if part == 0 else tagged.limit(0)
    return tagged.where(F.col("part") == F.lit(part))


def marks_column(marks: dict[int, int | None], parts: int) -> Column:
    """Per-row mark of its part as a literal map lookup; NULL where a part has none."""
    known = {p: m for p, m in marks.items() if m is not None}
    if not known:
        return F.lit(None).cast("bigint")
    if parts == 1 and 0 in known:
        return F.lit(known[0]).cast("bigint")
    return F.element_at(
        F.create_map(*[x for p, m in sorted(known.items()) for x in (F.lit(p), F.lit(m).cast("bigint"))]),
        F.col("part"))


def filter_after_key(df: DataFrame, key: str, marks: dict[int, int | None] | int | None,
                     parts: int = 1) -> DataFrame:
    """Rows strictly above the mark of their part; NULL keys never stay.

    The lowest mark is also applied as a plain ``key > m`` predicate so the
    Parquet scan can skip row groups; the per-part check is a map lookup.
    A part with no mark keeps all its non-NULL keys.
    """
    if not isinstance(marks, dict):
        marks = {p: marks for p in range(parts)}
    out = df.where(col(key).isNotNull())
    all_parts = [marks.get(p) for p in range(parts)]
    if all(m is not None for m in all_parts):
        out = out.where(col(key) > F.lit(min(all_parts)))
    if "part" not in out.columns:
        out = out.withColumn("part", part_of(key, parts))
    mark = marks_column(marks, parts)
    return out.where(mark.isNull() | (col(key) > mark))


def passed_marks(key: str, marks: dict[int, dict[int, int]]) -> Column:
    """True for keys that lie at or below a mark of their part under any of several part counts.

    ``marks`` maps a part count to the marks of its parts. A key is compared with the mark of the
    part that held it under each count, so marks stay usable when the part count changes.
    """
    found = F.lit(False)
    for parts, known in sorted(marks.items()):
        if known:
            mark = F.element_at(F.create_map(*[F.lit(x) for pair in sorted(known.items()) for x in pair]), part_of(key, parts))
            found = found | F.coalesce(col(key) <= mark, F.lit(False))
    return found


def count_pending(df: DataFrame, key: str | None, parts: int, condition: str | None,
                  marks: dict[int, int | None] | None = None) -> DataFrame:
    """Rows still to copy per part under the load's own predicates.

    One grouped count over a single scan; parts with nothing pending report 0.
    Output: part INT, mark BIGINT, pending BIGINT.
    """
    marks = marks or {}
    rows = filter_condition(df, condition)
    if key is None:
        rows = rows.withColumn("part", F.lit(0))
    else:
        rows = filter_after_key(rows, key, marks, parts)
    counted = rows.groupBy("part").agg(F.count(F.lit(1)).alias("pending"))
    spark = df.sparkSession
    all_parts = spark.createDataFrame(
        [(p, marks.get(p)) for p in range(parts)], "part INT, mark BIGINT")
    return (all_parts.join(counted, "part", "left")
            .select("part", "mark", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")))


def next_batch_bound(df: DataFrame, key: str, after: int | None, n: int | None) -> tuple[int | None, int]:
    """(last key, rows below it) of the next batch of ``n`` keys above ``after``.

    Planned as a top-n (``TakeOrderedAndProject``), so each task keeps only
    ``n`` keys; the scan gets ``key > after`` pushed down.
    """
    rows = df.where(col(key).isNotNull())
    if after is not None:
        rows = rows.where(col(key) > F.lit(after))
    keys = rows.select(col(key).alias("k"))
    if n is not None:
        keys = keys.orderBy("k").limit(n)
    r = keys.agg(F.max("k").alias("hi"), F.count(F.lit(1)).alias("n")).collect()[0]
    return r["hi"], r["n"]


def next_batch_bounds(df: DataFrame, key: str, part_col: str, parts: list[int],
                      n: int) -> dict[int, tuple[int | None, int]]:
    """next_batch_bound for several parts at once, in one Spark action.

    Each part is its own top-n branch of a union, so every task still keeps
    only ``n`` keys per part; only one job is scheduled for all parts.
    """
    branches = [df.where(F.col(part_col) == F.lit(p)).select(col(key).alias("k")).orderBy("k").limit(n)
                .agg(F.max("k").alias("hi"), F.count(F.lit(1)).alias("n")).withColumn("p", F.lit(p))
                for p in parts]
    if not branches:
        return {}
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return {r["p"]: (r["hi"], r["n"]) for r in out.collect()}


def next_batch_ends(df: DataFrame, key: str, part_col: str, parts: list[int], n: int,
                    batches: int) -> dict[int, list[int]]:
    """The last keys of the next batches of ``n`` rows of each part, up to ``batches`` of them, in one action.

    A batch also takes all further rows that share its last key.
    """
    most = n * batches

    def ends(keys: pd.DataFrame) -> pd.DataFrame:
        k, start, found = np.sort(keys["k"].to_numpy()), 0, []
        # The rows after the last whole batch may go on beyond those taken here.
        while start < len(k) and (start + n <= len(k) or len(k) < most):
            found.append(k[min(start + n, len(k)) - 1])
            start = np.searchsorted(k, found[-1], side="right")
        return pd.DataFrame({"p": keys["p"].iloc[0], "k": found})

    nearest = [df.where(F.col(part_col) == F.lit(p)).select(F.lit(p).alias("p"), col(key).cast("bigint").alias("k"))
               .orderBy("k").limit(most) for p in parts]
    out: dict[int, list[int]] = {}
    for r in reduce(DataFrame.unionByName, nearest).groupBy("p").applyInPandas(ends, "p INT, k BIGINT").collect():
        out.setdefault(r["p"], []).append(r["k"])
    return {p: sorted(found) for p, found in out.items()}


def next_batch(df: DataFrame, key: str, after: int | None, n: int | None) -> DataFrame:
    """The ``n`` smallest keys above ``after`` in key order, plus the ties of the last.

    NULL ``n`` gives every key above the mark. ``position`` numbers rows from
    1 in key order; rows sharing a key take their positions in any order.
    """
    rows = df.where(col(key).isNotNull())
    if after is not None:
        rows = rows.where(col(key) > F.lit(after))
    if n is not None:
        hi, _ = next_batch_bound(df, key, after, n)
        if hi is None:
            return rows.limit(0).withColumn("position", F.lit(0))
        rows = rows.where(col(key) <= F.lit(hi))
    return number_in_key_order(rows, key)


def number_in_key_order(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Add ``position`` 1, 2, ... in key order without gathering rows in one task.

    Rows are range-partitioned on the key plus a hash of the whole row, so
    even one key held by a third of the rows spreads over many tasks (ties
    may take their positions in any order). Each task numbers its sorted
    rows; the driver collects only one count per partition to offset them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64(*[col(c) for c in df.columns])
    ranged = (df.repartitionByRange(n, col(key), tie).sortWithinPartitions(col(key), tie)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint()
    counts = {r["__pid"]: r["c"] for r in ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("c")).collect()}
    offsets, run = {}, 0
    for pid in sorted(counts):
        offsets[pid] = run
        run += counts[pid]
    if not offsets:
        return df.withColumn("position", F.lit(None).cast("bigint")).limit(0)
    start = F.element_at(F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]),
                         F.col("__pid"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return ranged.withColumn("position", start + local + 1).drop("__pid", "__mid")


def latest_row_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``, plus ``versions``.

    ``versions`` counts distinct version values of the key. A single grouped
    aggregation with map-side partial aggregation; a hot key shrinks to one
    partial row per task before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[col(c).alias(c) for c in others])
    agg = df.groupBy(col(key).alias(key)).agg(
        F.max_by(packed, col(version)).alias("__row"),
        F.count_distinct(col(version)).alias("versions"),
    )
    return agg.select(key, *[F.col("__row")[c].alias(c) for c in others],
                      F.col("versions").cast("int").alias("versions"))
