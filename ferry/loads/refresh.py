"""Bring a loaded target in line with a later extract of its source.

Appending copies never look back at keys they have passed. A refresh compares every row of the
later extract with the target by key, and writes the outcome as one new version of the target,
published when complete. Until then, and after a failure, readers find the earlier version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.identifiers import col
from ferry.loads.quarantine import judge, open_stage, record_parts, set_aside
from ferry.loads.transfer import Transfer
from ferry.operators.checks import violation_flags
from ferry.operators.columns import conform, target_columns
from ferry.operators.rows import filter_condition
from ferry.plans.config import ConfigRow


def refresh_target(transfer: Transfer, row: ConfigRow) -> DataFrame:
    """Update edited rows of a keyed target, add new ones and keep the rest.

    Source rows above key 0 that pass the config row's condition are converted and judged one by
    one. A row that breaks a declared constraint, or shares its key with another, goes to the
    target's quarantine and changes nothing. Target rows whose keys the source lacks stay. Returns
    the target's rows with ``change``: added, updated (any converted value differs) or kept.
    """
    wh, key = transfer.warehouse, row.pkey
    decl = transfer.catalog.get(row.target)
    stage_id, marks = open_stage(transfer, row)
    source = filter_condition(transfer.sources.read(row.source), row.condition).where(col(key) > 0)
    conformed = conform(transfer.spark, source, decl, transfer.catalog.get(row.source), keep=tuple(source.columns))
    judged = judge(violation_flags(conformed, decl, key, None, transfer.parents(decl)), key, (key,))
    set_aside(transfer, row, stage_id, judged)

    names = target_columns(conformed)
    fresh = judged.where(F.size("reasons") == 0).select(F.struct(*(col(c) for c in names)).alias("new"))
    held = wh.read_target(row.target, decl).select(F.struct(*(col(c) for c in names)).alias("old"))
    both = held.join(fresh, F.col("old")[key] == F.col("new")[key], "full")
    same = reduce(lambda a, b: a & b, (F.col("old")[c].eqNullSafe(F.col("new")[c]) for c in names))
    change = (F.when(F.col("old").isNull(), "added")
              .when(F.col("new").isNotNull() & ~same, "updated").otherwise("kept"))
    merged = both.select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("row.*", "change")
    wh.write_load(row.target, merged.drop("change"), f"{stage_id}-refresh", replace=True)
    record_parts(transfer, row, stage_id, marks, judged)
    changes = merged.select(col(key), "change")
    return wh.read_target(row.target, decl).join(changes, key).select(*(col(c) for c in names), "change")
