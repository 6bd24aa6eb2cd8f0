"""Streaming jobs: extracts and the ledger read as streams until caught up.

Each runs with ``availableNow`` so it processes everything that has arrived
and stops; run again later (same ``work_dir``) to continue from the
checkpoint. Checkpoints live in the shared warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.commands.context import Tables
from ferry.loads.warehouse import Warehouse
from ferry.session import new_work_dir
from ferry.spec import TableDecl
from ferry.streaming.mirror import Mirror, mirror_stream, mirrored_schema
from ferry.streaming.sync import progress_report, read_stream, stream_copy, stream_progress

MOVEMENTS, AUDIT = "src_movements", "src_audit"
DEST_MOVEMENTS, DEST_VOID = "dest_movements", "dest_movements_void"


def stream_movements_sync(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep the void-movement target current from the movement extract as a stream."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, work_dir or new_work_dir(spark, "stream"))
    cfg = t.config_row(DEST_VOID)
    decl = t.catalog.get(DEST_VOID)
    # Copies start after key 0, so sentinel and missing keys are left out here too.
    stream = read_stream(spark, tables_dir, MOVEMENTS, t.read(MOVEMENTS).schema).where(F.col(cfg.pkey) > 0)
    q = stream_copy(spark, stream, wh, DEST_VOID, decl, f"{wh.root}/checkpoints/{DEST_VOID}",
                    condition=cfg.condition, source_decl=t.catalog.get(MOVEMENTS))
    q.awaitTermination()
    return wh.read_target(DEST_VOID, decl)


def mirror_movements(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current version of every movement that isn't void, kept from the extract as a stream."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, work_dir or new_work_dir(spark, "mirror"))
    cfg, source, decl = t.config_row(DEST_MOVEMENTS), t.read(MOVEMENTS), t.catalog.get(MOVEMENTS)
    target = "movements_mirror"
    mirror_stream(read_stream(spark, tables_dir, MOVEMENTS, source.schema), wh, target, cfg.pkey, "extracted_at",
                  f"{wh.root}/checkpoints/{target}", cfg.condition, decl).awaitTermination()
    return Mirror(wh, target, cfg.pkey, "extracted_at").read(mirrored_schema(spark, source, decl))


def stream_audit_append(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the audit extract, read as a stream, in an append-only folder."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, work_dir or new_work_dir(spark, "stream"))
    schema = t.read(AUDIT).schema
    decl = TableDecl.from_schema("audit_log", schema)
    stream = read_stream(spark, tables_dir, AUDIT, schema)
    q = stream_copy(spark, stream, wh, "audit_log", decl, f"{wh.root}/checkpoints/audit_log")
    q.awaitTermination()
    return wh.read_target("audit_log", decl)


def stream_progress_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The progress report maintained from the job ledger read as a stream."""
    t = Tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "progress")
    stream = read_stream(spark, tables_dir, "job_ledger", t.ledger.schema)
    q = stream_progress(spark, stream, f"{root}/jobs", f"{root}/checkpoints/progress")
    q.awaitTermination()
    return progress_report(spark, f"{root}/jobs")


__all__ = ["mirror_movements", "stream_audit_append", "stream_movements_sync", "stream_progress_report"]
