"""Batch plans for key-ordered loads.

A batch holds the next ``size`` qualifying rows in key order plus every
further row sharing its last key; the next batch starts after that key.
Bounds are found one batch at a time with a top-n over the key column alone
(each task keeps ``size`` keys), then every row is assigned to its batch in
one grouped pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.identifiers import col
from ferry.operators.rows import filter_after_key, filter_condition, next_batch_bounds


def qualifying(df: DataFrame, key: str, parts: int, condition: str | None,
               marks: dict[int, int | None]) -> DataFrame:
    """Rows passing the condition, above their part's mark, tagged with ``part``."""
    return filter_after_key(filter_condition(df, condition), key, marks, parts)


def batch_bounds(rows: DataFrame, key: str, parts: int, size: int,
                 marks: dict[int, int | None]) -> dict[int, list[int]]:
    """Last key of every batch, per part; one top-n action per batch round covers all parts."""
    keys = rows.select(col(key).alias("k"), "part")
    after = dict(marks)
    out: dict[int, list[int]] = {p: [] for p in range(parts)}
    live = list(range(parts))
    while live:
        above = keys.where(F.col("part").isin(live))
        known = {p: after[p] for p in live if after.get(p) is not None}
        if known:
            mark = F.element_at(
                F.create_map(*[x for p, m in sorted(known.items()) for x in (F.lit(p), F.lit(m))]),
                F.col("part"))
            above = above.where((F.col("k") > mark) | ~F.col("part").isin(list(known)))
        found = next_batch_bounds(above, "k", "part", live, size)
        nxt = []
        for p in live:
            hi, n = found.get(p, (None, 0))
            if hi is None:
                continue
            out[p].append(int(hi))
            after[p] = int(hi)
            if n >= size:
                nxt.append(p)
        live = nxt
    return out


def assign_batches(rows: DataFrame, key: str, bounds: dict[int, list[int]]) -> DataFrame:
    """Tag each row with its 1-based batch number from the per-part bounds."""
    filled = {p: b for p, b in bounds.items() if b}
    if not filled:
        return rows.withColumn("batch", F.lit(None).cast("int"))
    lookup = F.create_map(*[x for p, b in sorted(filled.items())
                            for x in (F.lit(p), F.array(*[F.lit(v).cast("bigint") for v in b]))])
    mine = F.element_at(lookup, F.col("part"))
    # Batch = 1 + number of bounds strictly below the key.
    below = F.size(F.filter(mine, lambda b: b < col(key).cast("bigint")))
    return rows.withColumn("batch", (below + 1).cast("int"))


def batch_boundaries(df: DataFrame, key: str, parts: int, condition: str | None,
                     marks: dict[int, int | None], size: int) -> DataFrame:
    """(part, batch, first_key, last_key, rows) for every batch a load would commit."""
    rows = qualifying(df, key, parts, condition, marks)
    bounds = batch_bounds(rows, key, parts, size, marks)
    tagged = assign_batches(rows, key, bounds)
    return (tagged.groupBy("part", "batch")
            .agg(F.min(col(key)).alias("first_key"), F.max(col(key)).alias("last_key"),
                 F.count(F.lit(1)).cast("bigint").alias("rows"))
            .where(F.col("batch").isNotNull()))


def approx_batch_boundaries(df: DataFrame, key: str, parts: int, condition: str | None,
                            marks: dict[int, int | None], size: int,
                            relative_error: float = 0.001) -> DataFrame:
    """Approximate upper keys of ceil(n / size) batches per part from key quantiles.

    One count per part, then one ``percentile_approx`` sketch per part; no row
    is ranked. The last batch ends at the part's largest key.
    """
    rows = qualifying(df, key, parts, condition, marks)
    spark = df.sparkSession
    stats = {r["part"]: (r["n"], r["hi"]) for r in
             rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max(col(key)).alias("hi")).collect()}
    out = []
    for p in range(parts):
        n, hi = stats.get(p, (0, None))
        if not n:
            continue
        k = math.ceil(n / size)
        uppers: list[int] = []
        if k > 1:
            fracs = [min(1.0, b * size / n) for b in range(1, k)]
            accuracy = max(10000, int(1 / relative_error), 100 * k)
            q = (rows.where(F.col("part") == p)
                 .agg(F.percentile_approx(col(key), fracs, accuracy).alias("q")).collect()[0]["q"])
            uppers = [int(v) for v in q]
        uppers.append(int(hi))
        for b in range(1, len(uppers)):
            uppers[b] = max(uppers[b], uppers[b - 1])
        out += [(p, b + 1, u) for b, u in enumerate(uppers)]
    return spark.createDataFrame(out, "part INT, batch INT, upper_key BIGINT")
