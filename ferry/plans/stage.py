"""Planning a stage: one job per valid config row and part, in run order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.ledger import last_watermarks
from ferry.plans.config import ConfigRow, config_problems
from ferry.sources.tables import UnknownTable
from ferry.spec import Catalog

PLAN_DDL = ("run_order INT, target STRING, part INT, source STRING, pkey STRING, parts INT, "
            "mode STRING, condition STRING, batchsize INT, start_after BIGINT")


@dataclass(frozen=True)
class PlannedJob:
    run_order: int
    row: ConfigRow
    part: int
    start_after: int

    def as_tuple(self):
        r = self.row
        return (self.run_order, r.target, self.part, r.source, r.pkey, r.parts, r.mode,
                r.condition, r.batchsize, self.start_after)


def run_order_key(job: tuple[ConfigRow, int]):
    """Priority, then condition text in code-point order (NULL last), target, part."""
    row, part = job
    return (row.priority, row.condition is None, row.condition or "", row.target, part)


def select_rows(rows: list[ConfigRow], catalog: Catalog, targets: list[str] | None) -> list[ConfigRow]:
    """Config rows named by ``targets`` (all when empty), names without case."""
    if not targets:
        return list(rows)
    wanted = {t.lower() for t in targets}
    configured = {r.target.lower() for r in rows}
    unknown = sorted(t for t in wanted if t not in configured and t not in catalog)
    if unknown:
        raise UnknownTable(f"unknown tables requested: {unknown}")
    return [r for r in rows if r.target.lower() in wanted]


def plan_jobs(spark: SparkSession, rows: list[ConfigRow], catalog: Catalog, ledger: DataFrame,
              targets: list[str] | None = None, resolve=None) -> list[PlannedJob]:
    """Jobs of a new stage, with each append job's start mark from the ledger.

    Rows with a config problem give no job. Marks come from one grouped
    aggregate over the ledger (one value per target and part).
    """
    bad = {(r.source, r.target) for r, _ in config_problems(spark, rows, catalog, resolve)}
    chosen = [r for r in select_rows(rows, catalog, targets) if (r.source, r.target) not in bad]
    appended = {r.target: r.parts for r in chosen if r.mode == "append" and r.pkey is not None}
    marks: dict[tuple[str, int], int] = {}
    if appended:
        known = ledger.where(ledger["target"].isin(sorted(appended)))
        if "parts" in ledger.columns:
            # A mark belongs to the part count that its job ran under; rows that don't tell it count for any.
            now = F.create_map(*(F.lit(x) for pair in sorted(appended.items()) for x in pair))
            known = known.where(F.col("parts").isNull() | (F.col("parts") == F.element_at(now, F.col("target"))))
        for m in last_watermarks(known).collect():
            if m["lastseq"] is not None:
                marks[(m["target"], m["part"])] = int(m["lastseq"])
    jobs = sorted(((r, p) for r in chosen for p in range(r.parts)), key=run_order_key)
    out = []
    for i, (r, p) in enumerate(jobs, start=1):
        start = marks.get((r.target, p), 0) if (r.mode == "append" and r.pkey is not None) else 0
        out.append(PlannedJob(i, r, p, start))
    return out


def plan_frame(spark: SparkSession, jobs: list[PlannedJob]) -> DataFrame:
    return spark.createDataFrame([j.as_tuple() for j in jobs], PLAN_DDL)
