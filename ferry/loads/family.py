"""Replace tables that refer to each other, as one unit.

A single target that others refer to must not be replaced: their rows could lose what they refer to.
A family is replaced from the referenced tables down. Each table is checked against what its parents
are about to hold, and all of them are published at the same moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ferry.loads.migration import load_rows
from ferry.loads.transfer import Transfer
from ferry.plans.config import ConfigRow
from ferry.spec import Catalog


def reference_levels(catalog: Catalog, targets: list[str]) -> dict[str, int]:
    """1 for targets that refer to no other of ``targets``, else one more than their highest parent."""
    names = {t.lower(): t for t in targets}
    parents = {t: {c.ref_table.lower() for c in catalog.get(t).columns if c.ref_table} & set(names) for t in names}
    levels: dict[str, int] = {}
    while len(levels) < len(names):
        ready = {t: 1 + max((levels[p] for p in parents[t]), default=0)
                 for t in names if t not in levels and parents[t] <= set(levels)}
        if not ready:
            raise ValueError(f"tables refer to each other in a circle: {sorted(set(names) - set(levels))}")
        levels |= ready
    return {names[t]: level for t, level in levels.items()}


def replace_family(transfer: Transfer, config: list[ConfigRow]) -> DataFrame:
    """Replace all targets of ``config``, or none of them, keeping out rows whose parents are missing.

    All rows must replace their targets. A row that breaks a constraint of its own is invalid; any other
    row with a reference to nothing that its parent's target will hold is orphaned. Both go to the
    target's quarantine with their reasons, where they stay even if a later load fails. Returns target, level, total (candidates), rows (written),
    invalid and orphaned. If a load fails, its error is raised, the jobs are recorded failed and every
    target stays as it was.
    """
    if not all(row.mode == "replace" for row in config):
        raise ValueError("a family is replaced as a whole, so none of its config rows may append")
    levels = reference_levels(transfer.catalog, [row.target for row in config])
    stage_id, _ = transfer.plan_stage(config)
    groups = {}
    for group in transfer.groups(transfer.stage_jobs(stage_id)):
        jobs = [transfer.job_state(job) for job in group]
        groups[jobs[0].target] = jobs
    if missing := sorted(set(levels) - set(groups)):
        raise ValueError(f"config rows with problems: {missing}")
    version = next(iter(groups.values()))[0].version
    family, started, counts = {t.lower(): version for t in groups}, transfer.clock(), []
    every = [job for jobs in groups.values() for job in jobs]
    try:
        for target in sorted(groups, key=lambda t: (levels[t], t)):
            orphaned = load_rows(groups[target], transfer, started, family)
            total, rows = (sum(getattr(s, n) for s in groups[target]) for n in ("total", "rows"))
            counts.append((target, levels[target], total, rows, total - rows - orphaned, orphaned))
        transfer.warehouse.publish_together(list(groups), version)
    except Exception as exc:
        for job in every:
            job.replaced, job.rows, job.batch = False, 0, 0
            transfer.record(job, "failed", started, error=str(exc))
        raise
    for job in every:
        transfer.record(job, "completed", started)
    return transfer.spark.createDataFrame(
        counts, "target STRING, level INT, total BIGINT, rows BIGINT, invalid BIGINT, orphaned BIGINT")
