"""Running copy jobs: count, batch, convert, check, write, record.

One job copies one part of one config row. Its pipeline keeps the order a
careful load needs: scan → part, condition and mark on source values → count
→ batch → convert → align → cast → check every declared constraint → write
with metrics → ledger. Payload rows never reach the driver; only counts,
batch bounds and ledger rows do.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import ExitStack
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ferry.functions.identifiers import col, quote
from ferry.loads.staging import StagedRows
from ferry.loads.warehouse import LOAD, Warehouse
from ferry.operators.checks import flag_names, violation_flags
from ferry.operators.columns import MissingColumns, conform, target_columns
from ferry.operators.ledger import latest_jobs, ledger_consistency, marks_of_other_parts, transfer_report
from ferry.operators.rows import filter_condition, next_batch_bounds, next_batch_ends, part_of, passed_marks
from ferry.plans.config import ConfigRow, read_config
from ferry.plans.stage import plan_frame, plan_jobs
from ferry.sources.fs import path_exists, read_text, write_text
from ferry.sources.jdbc import ForeignTables
from ferry.sources.tables import CatalogTables, TableFolder
from ferry.spec import Catalog, TableDecl


class UnknownJob(LookupError):
    """A job id with no ledger row."""


class CopyFailed(RuntimeError):
    """A job stopped: its batch broke a constraint, or a step raised."""


class StageFailed(RuntimeError):
    """At least one job of a stage failed; ``outcomes`` still describes all of them."""

    def __init__(self, message: str, outcomes: DataFrame, first: BaseException):
        super().__init__(message)
        self.outcomes = outcomes
        self.first = first


PART = "__part"  # part number carried with the selected source rows
KEEP = "__keep__"  # prefix conform gives to the columns it keeps
PART_KEPT = KEEP + PART
AHEAD = 500_000  # rows of a part whose batches are bounded and checked together, before each is committed


def _lookup(values: dict, key_col):
    """Literal map lookup: ``values[key_col]`` evaluated per row."""
    return F.element_at(F.create_map(*[x for k, v in sorted(values.items()) for x in (F.lit(k), F.lit(v))]),
                        key_col)


@dataclass
class JobState:
    job_id: int
    stage_id: int
    target: str
    part: int
    seq: int
    state: str
    lastseq: int
    rows: int
    total: int | None
    elapsed_us: int | None
    ts: dt.datetime | None
    stage_ts: dt.datetime
    source: str
    pkey: str | None
    parts: int
    mode: str
    condition: str | None
    batchsize: int | None
    start_after: int
    run_order: int | None
    batch: int
    replaced: bool
    base_us: int = 0

    @property
    def version(self) -> str:
        """The version of a replaced target that all jobs of the stage write together."""
        return f"stage-{self.stage_id}"

    def load_id(self, ahead: int) -> str:
        """The load of the batch that is ``ahead`` of the last committed one."""
        return f"{self.stage_id}-{self.job_id}-{self.batch + ahead}"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Transfer:
    """Plans and runs copies from named sources into a warehouse.

    ``sources`` finds and reads them: a folder, the session's catalog or another
    database. ``catalog`` declares source and target schemas; a target missing from it
    takes the source's schema.
    """

    def __init__(self, spark: SparkSession, sources: TableFolder | CatalogTables | ForeignTables,
                 warehouse: Warehouse,
                 catalog: Catalog, clock=_now, use_comments: bool = True):
        self.spark = spark
        self.sources = sources
        self.warehouse = warehouse
        self.catalog = catalog
        self.clock = clock
        self.use_comments = use_comments
        self.new_targets: set[str] = set()
        # A job has one writer at a time, so the state of the jobs that this object
        # touched and the stages it planned are kept instead of re-read.
        self._jobs: dict[int, JobState] = {}
        self._own_stages: set[int] = set()
        self._plans: dict[int, dict] = {}
        # The key up to which a job's next rows are known to break no constraint.
        self._checked: dict[int, int] = {}

    def worker(self) -> Transfer:
        """Another transfer over the same sources and warehouse, to run jobs in a thread of its own.

        It has a session of its own, as conversions change session settings while they are parsed.
        """
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        sources = copy(self.sources)
        sources.spark = session
        other = Transfer(session, sources, self.warehouse.beside(session), self.catalog, self.clock, self.use_comments)
        other.new_targets = self.new_targets
        return other

    def allow_new_target(self, name: str) -> None:
        """Let a copy create ``name``, an undeclared target, with the source's schema."""
        self.new_targets.add(name.lower())

    # ---- planning -------------------------------------------------------
    def plan_stage(self, config: DataFrame | list[ConfigRow],
                   targets: list[str] | None = None) -> tuple[int, DataFrame]:
        """Open a new stage and record one pending ledger row per job."""
        rows = read_config(config) if isinstance(config, DataFrame) else list(config)
        self.warehouse.reload_ledger()
        ledger = self.warehouse.ledger()
        jobs = plan_jobs(self.spark, rows, self.catalog, ledger, targets, self.resolve)
        ids = ledger.agg(F.max("stage_id").alias("s"), F.max("job_id").alias("j")).collect()[0]
        stage_id = max(int(ids["s"] or 0), self.warehouse_stage_max()) + 1
        first_job = int(ids["j"] or 0) + 1
        now = self.clock()
        held = {t: self.warehouse.load_ids(t) for t in sorted({j.row.target for j in jobs})}
        parts = {j.row.target: j.row.parts for j in jobs if j.row.mode == "append" and j.row.pkey is not None}
        passed = marks_of_other_parts(ledger, parts) if parts else {}
        write_text(self.spark, self._stage_file(stage_id),
                   json.dumps({"stage_id": stage_id, "stage_ts": now.isoformat(), "held": held, "passed": passed}) + "\n")
        self._own_stages.add(stage_id)
        pending = []
        for i, j in enumerate(jobs):
            r = j.row
            pending.append(dict(
                job_id=first_job + i, stage_id=stage_id, target=r.target, part=j.part, seq=1,
                state="pending", lastseq=j.start_after, rows=0, total=None, elapsed_us=None,
                ts=None, stage_ts=now, recorded_at=now, source=r.source, pkey=r.pkey,
                parts=r.parts, mode=r.mode, condition=r.condition, batchsize=r.batchsize,
                start_after=j.start_after, run_order=j.run_order, batch=0, replaced=False))
        self.warehouse.append_ledger(pending)
        for r in pending:
            self._jobs[r["job_id"]] = JobState(
                job_id=r["job_id"], stage_id=stage_id, target=r["target"], part=r["part"], seq=1,
                state="pending", lastseq=r["lastseq"], rows=0, total=None, elapsed_us=None, ts=None,
                stage_ts=now, source=r["source"], pkey=r["pkey"], parts=r["parts"], mode=r["mode"],
                condition=r["condition"], batchsize=r["batchsize"], start_after=r["start_after"],
                run_order=r["run_order"], batch=0, replaced=False)
        return stage_id, plan_frame(self.spark, jobs)

    def resolve(self, name: str) -> TableDecl | None:
        """An undeclared table: a stored source, or a target this warehouse holds."""
        if self.sources.exists(name):
            return TableDecl.from_schema(name, self.sources.read(name).schema)
        if name in self.warehouse.target_names() or name.lower() in self.new_targets:
            return TableDecl(name, ())
        return None

    def _stage_file(self, stage_id: int) -> str:
        return f"{self.warehouse.root}/stages/{stage_id}.json"

    def _stage_plan(self, stage_id: int) -> dict:
        """What was true when the stage was planned: ``held``, the loads of each target, and ``passed``."""
        if stage_id not in self._plans:
            path = self._stage_file(stage_id)
            self._plans[stage_id] = json.loads(read_text(self.spark, path)) if path_exists(self.spark, path) else {}
        return self._plans[stage_id]

    def passed_before(self, stage_id: int, target: str, key: str | None) -> Column | None:
        """True for keys that earlier stages passed under another part count; None where there was none.

        The stage's own marks don't cover these, as its parts hold other keys.
        """
        marks = self._stage_plan(stage_id).get("passed", {}).get(target)
        if key is None or not marks:
            return None
        return passed_marks(key, {int(n): {int(p): m for p, m in known.items()} for n, known in marks.items()})

    def warehouse_stage_max(self) -> int:
        path = f"{self.warehouse.root}/stages"
        if not path_exists(self.spark, path):
            return 0
        r = self.spark.read.schema("stage_id BIGINT").json(path).agg(F.max("stage_id")).collect()[0][0]
        return int(r or 0)

    # ---- ledger state ---------------------------------------------------
    def job_state(self, job_id: int) -> JobState:
        if job_id not in self._jobs:
            self._jobs[job_id] = self._read_job(job_id)
        return self._jobs[job_id]

    def _read_job(self, job_id: int) -> JobState:
        hist = self.warehouse.ledger().where(F.col("job_id") == F.lit(job_id))
        rows = latest_jobs(hist).collect()
        if not rows:
            raise UnknownJob(f"no job with id {job_id}")
        r = rows[0].asDict()
        first = hist.where(F.col("source").isNotNull()).orderBy("seq").limit(1).collect()
        opts = first[0].asDict() if first else r
        return JobState(
            job_id=job_id, stage_id=r["stage_id"], target=r["target"], part=r["part"],
            seq=r["seq"], state=r["state"], lastseq=int(r["lastseq"] or 0), rows=int(r["rows"] or 0),
            total=r["total"], elapsed_us=r["elapsed_us"], ts=r["ts"], stage_ts=r["stage_ts"],
            source=opts["source"], pkey=opts["pkey"], parts=opts["parts"] or 1, mode=opts["mode"],
            condition=opts["condition"], batchsize=opts["batchsize"],
            start_after=int(opts["start_after"] or 0), run_order=opts["run_order"],
            batch=int(r["batch"] or 0), replaced=bool(r["replaced"]))

    def record(self, s: JobState, state: str, started: dt.datetime, error: str | None = None) -> None:
        s.seq += 1
        s.state = state
        now = self.clock()
        s.elapsed_us = s.base_us + int((now - started).total_seconds() * 1e6)
        self.warehouse.append_ledger([dict(
            job_id=s.job_id, stage_id=s.stage_id, target=s.target, part=s.part, seq=s.seq,
            state=state, lastseq=s.lastseq, rows=s.rows, total=s.total, elapsed_us=s.elapsed_us,
            ts=s.ts, stage_ts=s.stage_ts, recorded_at=now, source=s.source, pkey=s.pkey,
            parts=s.parts, mode=s.mode, condition=s.condition, batchsize=s.batchsize,
            start_after=s.start_after, run_order=s.run_order, batch=s.batch, replaced=s.replaced,
            error=error)])

    # ---- declared tables -----------------------------------------------
    def target_decl(self, target: str, source_df: DataFrame) -> TableDecl:
        """The declared target, else the target takes the source's schema."""
        decl = self.catalog.get(target)
        return decl if decl is not None else TableDecl.from_schema(target, source_df.schema)

    def parents(self, target: TableDecl, versions: dict[str, str] | None = None) -> dict[str, DataFrame]:
        """Parent keys per referencing column, read from the referenced targets.

        ``versions`` names unpublished versions to read instead, by lower-case target name.
        """
        out = {}
        for c in target.columns:
            if c.ref_table:
                parent = self.catalog.get(c.ref_table)
                if parent is None:
                    continue
                rows = self.warehouse.read_target(parent.name, parent, version=(versions or {}).get(parent.name.lower()))
                out[c.name] = rows.select(col(c.ref_column or c.name).alias(c.name))
        return out

    # ---- jobs -----------------------------------------------------------
    def copy_job(self, job_id: int) -> JobState:
        """Run (or continue) one job; raises CopyFailed after recording a failure."""
        return self.copy_jobs([job_id])[0]

    def copy_jobs(self, job_ids: list[int]) -> list[JobState]:
        """Run the jobs of one config row (the parts of one target) together.

        The parts share every pass over the source: one grouped count, then per
        batch round one grouped constraint check and one write whose partitions
        are the parts' loads. Rows for more than one batch are first sorted by
        key into a folder of their own, so the number of source scans does not
        grow with the number of batches. Many of these batches are bounded and
        checked together; each is still written and recorded by itself. A part whose batch breaks a constraint
        fails alone; the others commit. Raises CopyFailed after recording failures.
        """
        with ExitStack() as scratch:
            return self._copy_jobs(job_ids, scratch)

    def _copy_jobs(self, job_ids: list[int], scratch: ExitStack) -> list[JobState]:
        states = [self.job_state(j) for j in job_ids]
        if len({(s.stage_id, s.target, s.source, s.pkey, s.parts, s.mode, s.condition, s.batchsize)
                for s in states}) > 1:
            raise ValueError("jobs run together must share one stage and config row")
        todo = [s for s in states if not (s.state == "completed" and s.pkey is None)]
        if not todo:
            return states  # a finished keyless job is never loaded twice in a stage
        s0, key = todo[0], todo[0].pkey
        started = self.clock()
        for s in todo:
            s.base_us = s.elapsed_us or 0
            if s.ts is None:
                s.ts = started
            self._checked.pop(s.job_id, None)
        try:
            self._refuse_replace_of_referenced(s0)
            src = self.sources.read(s0.source)
            decl = self.target_decl(s0.target, src)
            source_decl = self.catalog.get(s0.source)
            self._refuse_missing_declared(src, decl, source_decl)
            selected = self._selected_rows(src, s0)
            pending = self._count_parts(selected, todo)
            batched = key is not None and s0.batchsize is not None
            staged = None
            if batched and max(pending.values(), default=0) > s0.batchsize:
                staged = StagedRows(self._above_marks(selected, {s.part: s for s in todo}, key), key, PART,
                                    f"{self.warehouse.root}/staged/{uuid.uuid4().hex}")
                scratch.callback(staged.remove)
        except Exception as exc:
            for s in todo:
                self.record(s, "failed", started, error=str(exc))
            raise CopyFailed(f"{s0.target} parts {[s.part for s in todo]} failed: {exc}") from exc
        if s0.mode == "replace" and s0.version in self.warehouse.versions(s0.target):
            for s in todo:
                s.replaced = True
        live: dict[int, JobState] = {}
        for s in todo:
            s.total = s.rows + pending.get(s.part, 0)
            self.record(s, "running", started)
            live[s.part] = s
        errors: list[str] = []
        finished: list[JobState] = []
        ends: dict[int, list[int]] = {}
        while live:
            if staged is not None:
                finished += [live.pop(p) for p, s in list(live.items()) if staged.reach(p, s.lastseq, 1) is None]
                if not live:
                    break
                if not all(ends.get(p) for p in live):
                    selected, ends = self._look_ahead(staged, live, decl, source_decl)
                bounds = {p: ends[p].pop(0) for p in live}
                rows = self._next_rows(selected, live, bounds)
                writing = dict(live)
            elif batched:
                rows, bounds = self._above_marks(selected, live, key), {}
                found = next_batch_bounds(rows, key, PART, sorted(live), s0.batchsize)
                for p, s in list(live.items()):
                    hi, _ = found.get(p, (None, 0))
                    if hi is None:
                        finished.append(live.pop(p))
                    else:
                        bounds[p] = int(hi)
                if not bounds:
                    break
                rows = self._up_to(rows, key, bounds)
                writing = {p: live[p] for p in bounds}
            else:
                writing = {p: s for p, s in live.items() if pending.get(p, 0) > 0}
                rows = self._above_marks(selected, live, key).where(F.col(PART).isin(list(writing)))
            if writing:
                try:
                    written, bad = self._commit(writing, rows, decl, source_decl, todo,
                                                bounds if batched else None)
                except Exception as exc:
                    written, bad = {}, {p: str(exc) for p in writing}
                    if len(writing) > 1:  # find the parts that can't load; the others go on
                        written, bad = self._commit_apart(writing, rows, decl, source_decl, todo,
                                                          bounds if batched else None)
                for p, msg in bad.items():
                    self.record(live.pop(p), "failed", started, error=msg)
                    errors.append(msg)
                for p, (n, top) in written.items():
                    s = live[p]
                    s.rows += n
                    if key is not None and top is not None:
                        s.lastseq = max(s.lastseq, int(top))
                    if batched:
                        self.record(s, "running", started)
            if not batched:
                break
        # Only when all parts are done and none had a row is a replaced target known to be empty. The
        # second look is for workers that end at the same moment and miss each other in the first.
        if not errors:
            self._empty_if_done(s0, decl, job_ids)
        self._raise_to_passed([*finished, *live.values()], decl)
        for s in [*finished, *live.values()]:
            self.record(s, "completed", started)
        if not errors:
            self._empty_if_done(s0, decl, [])
        if errors:
            raise CopyFailed(f"{s0.target}: {errors[0]}")
        return states

    def _raise_to_passed(self, done: list[JobState], decl: TableDecl) -> None:
        """Raise marks to the largest key that the target holds of those passed under other part counts.

        Only finished parts may take such a mark: one that stops half way still has lower keys to copy.
        """
        key = done[0].pkey if done else None
        passed = self.passed_before(done[0].stage_id, done[0].target, key) if done else None
        if passed is None or decl.column(key) is None:
            return
        held = self.warehouse.read_target(done[0].target, decl).where(passed)
        tops = {r["p"]: int(r["top"]) for r in held.groupBy(part_of(key, done[0].parts).alias("p"))
                .agg(F.max(col(key)).alias("top")).collect()}
        for s in done:
            s.lastseq = max(s.lastseq, tops.get(s.part, 0))

    def _empty_if_done(self, s: JobState, decl: TableDecl, ending: list[int]) -> None:
        """Empty a replaced target if no job of its stage wrote a row and all but ``ending`` are completed."""
        if s.mode != "replace" or s.version in self.warehouse.versions(s.target):
            return
        self.warehouse.reload_ledger()
        jobs = latest_jobs(self.warehouse.ledger().where(
            (F.col("stage_id") == s.stage_id) & (F.col("target") == s.target)))
        if jobs.where((F.col("state") != "completed") & ~F.col("job_id").isin(ending)).isEmpty():
            self.warehouse.empty_target(s.target, decl, s.version)

    def _commit_apart(self, writing: dict[int, JobState], rows: DataFrame, decl: TableDecl,
                      source_decl: TableDecl | None, group: list[JobState], bounds: dict[int, int] | None):
        """Commit each part by itself, so that one that raises fails alone."""
        written, bad = {}, {}
        for p, s in writing.items():
            try:
                part = PART_KEPT if PART_KEPT in rows.columns else PART
                done, refused = self._commit({p: s}, rows.where(F.col(part) == p), decl, source_decl,
                                             group, bounds and {p: bounds[p]})
            except Exception as exc:
                done, refused = {}, {p: str(exc)}
            written |= done
            bad |= refused
        return written, bad

    def _refuse_replace_of_referenced(self, s: JobState) -> None:
        if s.mode == "replace":
            refs = self.catalog.referencing(s.target)
            if refs:
                names = sorted({f"{t}.{c.name}" for t, c in refs})
                raise CopyFailed(f"refusing to replace {s.target}: referenced by {names}")

    def _refuse_missing_declared(self, src: DataFrame, target: TableDecl,
                                 source_decl: TableDecl | None) -> None:
        if source_decl is None:
            return
        stored = set(src.columns)
        missing = [c.name for c in target.columns
                   if c.name not in stored and source_decl.column(c.name) is not None]
        if missing:
            raise MissingColumns(f"declared source columns missing from the extract: {missing}")

    def _selected_rows(self, src: DataFrame, s: JobState) -> DataFrame:
        """Source rows passing the condition (on source values), tagged with their part."""
        rows = filter_condition(src, s.condition)
        if s.pkey is None:
            return rows.withColumn(PART, F.lit(0))
        passed = self.passed_before(s.stage_id, s.target, s.pkey)
        if passed is not None:
            rows = rows.where(~passed)
        return rows.where(col(s.pkey).isNotNull()).withColumn(PART, part_of(s.pkey, s.parts))

    def _above_marks(self, selected: DataFrame, live: dict[int, JobState], key: str | None) -> DataFrame:
        """Rows of the live parts above each part's mark; the lowest mark is pushed down."""
        rows = selected.where(F.col(PART).isin(list(live)))
        if key is None:
            return rows
        marks = {p: s.lastseq for p, s in live.items()}
        return rows.where(col(key) > F.lit(min(marks.values()))).where(col(key) > _lookup(marks, F.col(PART)))

    @staticmethod
    def _up_to(rows: DataFrame, key: str, tops: dict[int, int]) -> DataFrame:
        """Rows up to the top key of their part; the highest top is pushed down."""
        if not tops:
            return rows
        return rows.where(col(key) <= F.lit(max(tops.values()))).where(col(key) <= _lookup(tops, F.col(PART)))

    def _count_parts(self, selected: DataFrame, todo: list[JobState]) -> dict[int, int]:
        """Rows still to copy per part, in one grouped count."""
        live = {s.part: s for s in todo}
        rows = self._above_marks(selected, live, todo[0].pkey)
        return {r[PART]: int(r["n"]) for r in rows.groupBy(PART).agg(F.count(F.lit(1)).alias("n")).collect()}

    def _look_ahead(self, staged: StagedRows, live: dict[int, JobState], decl: TableDecl,
                    source_decl: TableDecl | None) -> tuple[DataFrame, dict[int, list[int]]]:
        """The converted rows of the next batches, and the last key of each batch of a part.

        Parts that break no constraint in any of these batches need no check when they are committed. In the
        others each batch is checked by itself, so that those before the first bad one still load.
        """
        s0 = next(iter(live.values()))
        key, size = s0.pkey, s0.batchsize
        batches = max(1, AHEAD // size)
        reach = {p: staged.reach(p, s.lastseq, size * batches) for p, s in live.items()}
        rows = self._up_to(self._above_marks(staged.up_to(reach), live, key), key, reach)
        ends = next_batch_ends(rows, key, PART, sorted(live), size, batches)
        tops = {p: found[-1] for p, found in ends.items()}
        try:
            rows = self._conform(rows, decl, source_decl, key)
            loads = [s.load_id(i) for p, s in live.items() for i in range(1, len(ends[p]) + 1)]
            bad = self._violations(live, self._next_rows(rows, live, tops), decl, loads, tops)
        except Exception:  # a value that raises; the batch that holds it will fail
            return rows, ends
        self._checked |= {s.job_id: tops[p] for p, s in live.items() if p not in bad}
        return rows, ends

    @staticmethod
    def _next_rows(rows: DataFrame, live: dict[int, JobState], tops: dict[int, int]) -> DataFrame:
        """Rows, converted or not, above the mark of their part and up to its top key."""
        prefix = KEEP if PART_KEPT in rows.columns else ""
        part = quote(prefix + PART)
        return rows.where(" OR ".join(
            f"({part} = {p} AND {quote(prefix + s.pkey)} > {s.lastseq} AND {quote(prefix + s.pkey)} <= {tops[p]})"
            for p, s in live.items()))

    def _conform(self, rows: DataFrame, decl: TableDecl, source_decl: TableDecl | None, key: str | None) -> DataFrame:
        return conform(self.spark, rows, decl, source_decl, allow_missing=True,
                       keep=(key, PART) if key is not None else (PART,), use_comments=self.use_comments)

    def _violations(self, writing: dict[int, JobState], conformed: DataFrame, decl: TableDecl, loads: list[str],
                    bounds: dict[int, int] | None) -> dict[int, str]:
        """What the rows of each part break, counted in one aggregation; ``loads`` are those about to be written."""
        s0 = next(iter(writing.values()))
        key = s0.pkey
        target_key = decl.key_columns[0] if decl.key_columns else None
        existing = None
        replace = s0.mode == "replace"
        stored = s0.version in self.warehouse.versions(s0.target) if replace else self.warehouse.has_target(s0.target)
        if target_key is not None and stored:
            # What an interrupted attempt left of these very loads is about to be replaced.
            existing = self.warehouse.read_target(
                s0.target, decl, version=s0.version if replace else None, without=loads)
            if target_key == key:
                # Only target keys inside this round's range can collide; the
                # range filter lets Parquet statistics skip the other loads.
                existing = existing.where(col(key) > F.lit(min(s.lastseq for s in writing.values())))
                if bounds:
                    existing = existing.where(col(key) <= F.lit(max(bounds.values())))
        flagged = violation_flags(conformed, decl, target_key, existing, self.parents(decl))
        names = flag_names(flagged)
        bad: dict[int, str] = {}
        if names:
            for r in flagged.groupBy(col(PART_KEPT).alias("p")).agg(
                    *[F.count_if(col(n)).alias(n) for n in names]).collect():
                found = {n: int(r[n]) for n in names if r[n]}
                if found:
                    bad[r["p"]] = f"{s0.target} part {r['p']}: rows break constraints {found}"
        return bad

    def _commit(self, writing: dict[int, JobState], rows: DataFrame, decl: TableDecl,
                source_decl: TableDecl | None, group: list[JobState], bounds: dict[int, int] | None = None):
        """Check a batch round against every declared constraint, then commit the clean parts.

        Returns ({part: (rows written, largest key)}, {part: violation message}).
        Violations are counted per part in one aggregation; the clean parts are
        written in one job, each part to its own load partition.
        """
        s0 = next(iter(writing.values()))
        key = s0.pkey
        conformed = rows if PART_KEPT in rows.columns else self._conform(rows, decl, source_decl, key)
        kpart = col(PART_KEPT)
        loads = {p: s.load_id(1) for p, s in writing.items()}
        replace = s0.mode == "replace"
        checked = bounds and all(bounds[p] <= self._checked.get(s.job_id, 0) for p, s in writing.items())
        bad = {} if checked else self._violations(writing, conformed, decl, list(loads.values()), bounds)
        good = sorted(p for p in writing if p not in bad)
        if not good:
            return {}, bad
        obs = Observation(f"load_{s0.stage_id}_{s0.target}_{'_'.join(loads[p] for p in good)}")
        metrics = []
        for p in good:
            metrics.append(F.count_if(kpart == p).alias(f"n{p}"))
            if key is not None:
                metrics.append(F.max(F.when(kpart == p, col(KEEP + key))).alias(f"t{p}"))
        payload = (conformed.where(kpart.isin(good)).observe(obs, *metrics)
                   .select(*[col(c) for c in target_columns(conformed)],
                           _lookup({p: loads[p] for p in good}, kpart).alias(LOAD)))
        self.warehouse.write_loads(s0.target, payload, replace, s0.version)
        if replace:
            for g in group:
                g.replaced = True
        got = obs.get
        for p in good:
            writing[p].batch += 1
        return {p: (int(got.get(f"n{p}") or 0), got.get(f"t{p}")) for p in good}, bad

    # ---- stages ---------------------------------------------------------
    def stage_jobs(self, stage_id: int) -> list[int]:
        """Job ids of a stage in run order."""
        if stage_id in self._own_stages:
            mine = [j for j in self._jobs.values() if j.stage_id == stage_id]
            return [j.job_id for j in sorted(mine, key=lambda j: (j.run_order or 0, j.job_id))]
        jobs = latest_jobs(self.warehouse.ledger().where(F.col("stage_id") == stage_id))
        rows = jobs.select("job_id", "run_order", "target", "part").collect()
        return [r["job_id"] for r in sorted(rows, key=lambda r: (r["run_order"] or 0, r["job_id"]))]

    def outcomes(self, stage_id: int) -> DataFrame:
        """One row per job of the stage from its latest ledger row."""
        jobs = latest_jobs(self.warehouse.ledger().where(F.col("stage_id") == stage_id))
        return jobs.select("job_id", "target", "part", "state", "rows", "total",
                           F.when(F.col("pkey").isNotNull(), F.col("lastseq")).alias("lastseq"))

    def progress(self, stage_id: int) -> DataFrame:
        """Progress per target of a stage, also while some of its jobs still wait."""
        return transfer_report(latest_jobs(self.warehouse.ledger().where(F.col("stage_id") == stage_id)))

    def run_jobs(self, stage_id: int, skip_completed: bool = False, skip: set[int] | None = None,
                 workers: int = 1) -> DataFrame:
        """Run the stage's jobs in run order; a failed job does not stop the others.

        With several ``workers``, targets are loaded at the same time. A target waits for those that
        come before it and that it refers to, so the outcome is that of one worker.
        """
        ids = [j for j in self.stage_jobs(stage_id) if j not in (skip or set())]
        groups = self.groups(ids, skip_completed)
        failed: dict[int, BaseException] = {}

        def run(number: int, transfer: Transfer) -> None:
            try:
                transfer.copy_jobs(groups[number])
            except CopyFailed as exc:
                failed[number] = exc

        if workers == 1:
            for number in range(len(groups)):
                run(number, self)
        else:
            self._run_together(groups, run, workers)
        first = failed[min(failed)] if failed else None
        out = self.outcomes(stage_id)
        if first is not None:
            raise StageFailed(f"stage {stage_id}: {first}", out, first)
        return out

    def _run_together(self, groups: list[list[int]], run: Callable[[int, Transfer], None], workers: int) -> None:
        targets = [self.job_state(group[0]).target.lower() for group in groups]
        others = [self.worker() for _ in groups]
        for other in others:  # each job runs in one of them only, so they can share what is known of jobs
            other._jobs, other._own_stages = self._jobs, self._own_stages
        done: list[Future] = []

        def start(number: int) -> None:
            decl = self.catalog.get(targets[number])
            needed = {c.ref_table.lower() for c in decl.columns if c.ref_table} if decl else set()
            # Groups start in order, so those waited for are running or done: no two wait for each other.
            wait([done[i] for i in range(number) if targets[i] in needed | {targets[number]}])
            run(number, others[number])

        with ThreadPoolExecutor(workers) as pool:
            for number in range(len(groups)):
                done.append(pool.submit(start, number))
        for future in done:
            future.result()
        self.warehouse.reload_ledger()

    def groups(self, job_ids: list[int], skip_completed: bool = False) -> list[list[int]]:
        """Consecutive jobs of one config row, which run as one group."""
        groups: list[list[int]] = []
        last = None
        for job_id in job_ids:
            s = self.job_state(job_id)
            if skip_completed and s.state == "completed":
                last = None
                continue
            row = (s.stage_id, s.target, s.source, s.pkey, s.parts, s.mode, s.condition, s.batchsize)
            if row == last:
                groups[-1].append(job_id)
            else:
                groups.append([job_id])
            last = row
        return groups

    def run_stage(self, config: DataFrame | list[ConfigRow], targets: list[str] | None = None,
                  workers: int = 1) -> DataFrame:
        """Plan a new stage and run every job; raises StageFailed after all ran."""
        stage_id, _ = self.plan_stage(config, targets)
        return self.run_jobs(stage_id, workers=workers)

    def resume_stage(self, stage_id: int, verify: bool = True) -> DataFrame:
        """Continue every unfinished job of a stage from its recorded mark.

        With ``verify``, a job is not resumed while its ledger history breaks the
        ledger's rules, nor while its keyed target holds rows above the recorded marks that
        came since the stage was planned and that no load of this stage (which a replay
        replaces) explains.
        Blocked jobs are recorded failed with the reason; the others resume,
        and StageFailed is raised at the end.
        """
        blocked = self.verify_resume(stage_id) if verify else {}
        started = self.clock()
        for job_id, reason in blocked.items():
            st = self.job_state(job_id)
            if st.state != "completed":
                st.base_us = st.elapsed_us or 0
                self.record(st, "failed", started, error=reason)
        first: BaseException | None = CopyFailed(next(iter(blocked.values()))) if blocked else None
        try:
            out = self.run_jobs(stage_id, skip_completed=True, skip=set(blocked))
        except StageFailed as exc:
            first = first or exc.first
            out = exc.outcomes
        if first is not None:
            raise StageFailed(f"stage {stage_id}: {first}", out, first)
        return out

    def verify_resume(self, stage_id: int) -> dict[int, str]:
        """Jobs of the stage that must not resume, with the reason for each."""
        ledger = self.warehouse.ledger()
        stage_jobs = latest_jobs(ledger.where(F.col("stage_id") == stage_id)).where("state <> 'completed'").select("job_id")
        blocked: dict[int, str] = {}
        for r in ledger_consistency(ledger.join(stage_jobs, "job_id", "left_semi")).collect():
            blocked.setdefault(r["job_id"], f"ledger rule broken: {r['problem']} at seq {r['first_seq']}")
        held = self._stage_plan(stage_id).get("held", {})
        keyed: dict[str, list[JobState]] = {}
        for job_id in self.stage_jobs(stage_id):
            st = self.job_state(job_id)
            if st.pkey is not None:
                keyed.setdefault(st.target, []).append(st)
        for target, states in keyed.items():
            st = states[0]
            decl = self.catalog.get(target)
            if decl is None or decl.column(st.pkey) is None or not self.warehouse.has_target(target):
                continue
            marks = {r["part"]: int(r["m"]) for r in ledger.where(F.col("target") == target)
                     .groupBy("part").agg(F.max("lastseq").alias("m")).collect()}
            if not marks:
                continue
            rows = self.warehouse.read_target(target, decl, with_load=True)
            tagged = rows.where(col(st.pkey).isNotNull()).withColumn(PART, part_of(st.pkey, st.parts))
            mark = F.coalesce(_lookup(marks, F.col(PART)), F.lit(0))
            before = held.get(target, [])
            stray = (tagged.where((col(st.pkey) > mark) & ~F.col(LOAD).startswith(f"{stage_id}-")
                                  & ~F.col(LOAD).isin(before))
                     .limit(1).count())
            if stray:
                for s_ in states:
                    blocked.setdefault(s_.job_id, f"{target} holds rows above its recorded marks")
        return blocked
