"""Jobs that load targets and return what landed, read back from the warehouse.

Each run writes into a fresh warehouse under the session's shared checkpoint
folder (or ``work_dir``). Existing declared targets found in ``tables_dir``
are adopted with their rows, and the folder's job ledger is continued, so
marks and stage ids carry on from earlier loads. A failed job is recorded in
the ledger and reported in the result; it does not stop the other jobs.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ferry.commands.context import Tables, open_transfer
from ferry.loads.family import replace_family
from ferry.loads.quarantine import backfill_missing_keys as _backfill
from ferry.loads.quarantine import quarantine_load
from ferry.loads.transfer import StageFailed, Transfer
from ferry.loads.warehouse import Warehouse
from ferry.operators.ledger import latest_jobs
from ferry.operators.rows import count_pending, filter_after_key, filter_condition
from ferry.plans.config import ConfigRow, derive_config, read_config
from ferry.plans.stage import plan_jobs
from ferry.session import new_work_dir
from ferry.sources.tables import TableFolder
from ferry.spec import Catalog, TableDecl

MOVEMENTS, ACCOUNTS, AUDIT = "src_movements", "src_accounts", "src_audit"
# The columns by which the tables of the order store refer to each other, and what their rows must meet.
ORDER_STORE = {
    "region": {}, "nation": {"n_regionkey": "region"}, "customer": {"c_nationkey": "nation"},
    "supplier": {"s_nationkey": "nation"}, "part": {}, "orders": {"o_custkey": "customer"},
    "lineitem": {"l_orderkey": "orders", "l_partkey": "part", "l_suppkey": "supplier"},
}
BALANCES = {"c_acctbal": "c_acctbal >= 0", "s_acctbal": "s_acctbal >= 0"}
DEST_MOVEMENTS, DEST_ACCOUNTS, DEST_VOID, DEST_AUDIT = (
    "dest_movements", "dest_accounts", "dest_movements_void", "dest_audit")


def run_quietly(transfer: Transfer, config, targets: list[str] | None = None) -> int:
    """Plan and run a stage; job failures stay in the ledger instead of raising."""
    stage_id, _ = transfer.plan_stage(config, targets)
    try:
        transfer.run_jobs(stage_id)
    except StageFailed:
        pass
    return stage_id


def _read_back(transfer: Transfer, tables: Tables, target: str) -> DataFrame:
    decl = tables.catalog.get(target)
    return transfer.warehouse.read_target(target, decl)


def run_stage(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Plan every valid config row and run all jobs; one outcome row per job."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    try:
        out = transfer.run_stage(tables.config, workers=4)
    except StageFailed as exc:
        out = exc.outcomes
    return out.select("target", "part", "state", "rows", "total", "lastseq")


def copy_accounts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the account extract above its stored mark; the target read back."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    run_quietly(transfer, tables.config, [DEST_ACCOUNTS])
    return _read_back(transfer, tables, DEST_ACCOUNTS)


def copy_movements_batched(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load accounts, then movements in 4 parts and committed batches."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    run_quietly(transfer, tables.config, [DEST_ACCOUNTS, DEST_MOVEMENTS])
    return _read_back(transfer, tables, DEST_MOVEMENTS)


def copy_void_movements(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replace the void-movement target with void or negative movements."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    run_quietly(transfer, tables.config, [DEST_VOID])
    return _read_back(transfer, tables, DEST_VOID)


def copy_audit_replace(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replace the audit target in one keyless pass, all or nothing."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    run_quietly(transfer, tables.config, [DEST_AUDIT])
    return _read_back(transfer, tables, DEST_AUDIT)


def copy_keyless(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Copy audit updates in one pass with no key, order or mark."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    row = ConfigRow(AUDIT, "audit_updates", None, Decimal(1), 1, True,
                    "lower(trim(action)) = 'update'", None)
    transfer.allow_new_target("audit_updates")
    run_quietly(transfer, [row])
    return transfer.warehouse.read_target("audit_updates", tables.read(AUDIT).schema)


def _batch_rows(transfer: Transfer, stage_id: int) -> DataFrame:
    """(part, batch, rows, lastseq) of every committed batch of a stage."""
    led = transfer.warehouse.ledger().where((F.col("stage_id") == stage_id) & (F.col("batch") >= 1))
    per_batch = led.groupBy("job_id", "batch").agg(
        F.max_by(F.struct("part", "rows", "lastseq"), "seq").alias("r"))
    w = Window.partitionBy("job_id").orderBy("batch")
    return per_batch.select(
        F.col("r.part").alias("part"), F.col("batch").cast("int").alias("batch"),
        (F.col("r.rows") - F.coalesce(F.lag("r.rows").over(w), F.lit(0))).cast("bigint").alias("rows"),
        F.col("r.lastseq").cast("bigint").alias("lastseq"))


def copy_batched(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                 batch_size: int = 10000) -> DataFrame:
    """Pending movements into the void-movement target in 2 parts and key-ordered batches."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir, with_history=False)
    row = ConfigRow(MOVEMENTS, DEST_VOID, "movement_id", Decimal(1), 2, False,
                    "lower(trim(status)) = 'pending'", batch_size)
    stage_id = run_quietly(transfer, [row])
    return _batch_rows(transfer, stage_id)


def load_metrics(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows and largest key written per part, measured on the write itself."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    cfg = tables.config_row(DEST_VOID)
    stage_id = run_quietly(transfer, [cfg])
    jobs = latest_jobs(transfer.warehouse.ledger().where(F.col("stage_id") == stage_id))
    return jobs.select("part", "rows",
                       F.when(F.col("rows") > 0, F.col("lastseq")).cast("bigint").alias("lastseq"))


def incremental_stage(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """New stage for keyed append targets: start mark, pending rows, next mark."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    # The whole config is planned, so that an append target that another row replaces is refused.
    every = plan_jobs(spark, read_config(tables.config), tables.catalog, transfer.warehouse.ledger())
    jobs = [j for j in every if j.row.mode == "append" and j.row.pkey is not None]
    rows = list(dict.fromkeys(j.row for j in jobs))
    frames = []
    for r in sorted({j.row for j in jobs}, key=lambda r: r.target):
        marks = {j.part: j.start_after for j in jobs if j.row == r}
        src = tables.read(r.source)
        pending = count_pending(src, r.pkey, r.parts, r.condition, marks)
        above = filter_after_key(filter_condition(src, r.condition), r.pkey, marks, r.parts)
        top = above.groupBy("part").agg(F.max(r.pkey).cast("bigint").alias("top"))
        frames.append(pending.join(top, "part", "left").select(
            F.lit(r.target).alias("target"), "part", F.col("mark").alias("start_after"), "pending",
            F.coalesce("top", "mark").cast("bigint").alias("next_mark")))
    plan = frames[0]
    for f in frames[1:]:
        plan = plan.unionByName(f)
    # Fix the counts before the load changes the ledger and targets.
    plan = plan.checkpoint()
    run_quietly(transfer, rows)
    return plan


def copy_matching_tables(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Copy every src_X / dest_X pair, keyed where the target has one key column."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    rows = [r for r in read_config(derive_config(tables.column_catalog))
            if tables.folder.exists(r.source)]
    stage_id = run_quietly(transfer, rows)
    jobs = latest_jobs(transfer.warehouse.ledger().where(F.col("stage_id") == stage_id))
    return jobs.select("source", "target", "pkey", "state", "rows",
                       F.when(F.col("pkey").isNotNull() & (F.col("rows") > 0), F.col("lastseq"))
                       .cast("bigint").alias("lastseq"))


def replace_linked_tables(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replace the tables of the order store as one unit; rows written and kept out for each."""
    folder = TableFolder(spark, tables_dir)
    stored = {name: TableDecl.from_schema(name, folder.read(name).schema) for name in ORDER_STORE}
    catalog = Catalog({name: TableDecl(name, tuple(
        replace(c, check_expr=BALANCES.get(c.name), ref_table=parent, ref_column=parent and stored[parent].names[0])
        for c in stored[name].columns for parent in [links.get(c.name)])) for name, links in ORDER_STORE.items()})
    transfer = Transfer(spark, folder, Warehouse(spark, work_dir or new_work_dir(spark, "family")), catalog)
    return replace_family(transfer, [ConfigRow(name, name, None, Decimal(1), 1, True, None, None) for name in ORDER_STORE])


def copy_with_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load movements row by row; refused rows go to quarantine with reasons."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    parents = tables.read(ACCOUNTS).where(F.col("account_id") > 0).select("account_id")
    return quarantine_load(transfer, tables.config_row(DEST_MOVEMENTS), {"account_id": parents})


def backfill_missing_keys(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Insert movements whose keys the target lacks, late low keys included."""
    tables, transfer = open_transfer(spark, tables_dir, work_dir)
    parents = tables.read(ACCOUNTS).where(F.col("account_id") > 0).select("account_id")
    return _backfill(transfer, tables.config_row(DEST_MOVEMENTS), {"account_id": parents},
                     version="extracted_at")
