"""Jobs over the job ledger: progress, marks, failures, rates and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.commands.context import Tables
from ferry.operators import ledger as L
from ferry.operators import recovery


def transfer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress per stage and target from each job's latest ledger row."""
    return L.transfer_report(L.latest_jobs(Tables(spark, tables_dir).ledger))


def last_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.last_watermarks(Tables(spark, tables_dir).ledger)


def compact_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.compact_ledger(Tables(spark, tables_dir).ledger)


def failed_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.failed_jobs(Tables(spark, tables_dir).ledger)


def resume_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.resume_plan(Tables(spark, tables_dir).ledger)


def stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stage_summary(Tables(spark, tables_dir).ledger)


def target_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.target_throughput(Tables(spark, tables_dir).ledger)


def job_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.job_rates(Tables(spark, tables_dir).ledger)


def slow_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.slow_jobs(Tables(spark, tables_dir).ledger)


def duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.duration_model(Tables(spark, tables_dir).ledger)


def eta_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.eta_forecast(Tables(spark, tables_dir).ledger)


def ledger_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_consistency(Tables(spark, tables_dir).ledger)


def config_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.config_drift(t.ledger, t.config)


def tune_batch_size(spark: SparkSession, tables_dir: str, target_seconds: float = 60.0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.tune_batch_size(t.ledger, t.config, target_seconds)


def warehouse_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads found under the targets against the ledger: orphan, missing and incomplete ones."""
    tables = Tables(spark, tables_dir)
    return recovery.warehouse_loads(tables.read("load_files"), tables.ledger)


def recover_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each job damaged by a crash resumes, and the files to drop before."""
    tables = Tables(spark, tables_dir)
    return recovery.recover_jobs(tables.read("load_files"), tables.ledger)


def clean_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files under the targets that can go: versions replaced twice since, and loads no batch recorded."""
    tables = Tables(spark, tables_dir)
    return recovery.removable_files(tables.read("load_files"), tables.ledger, tables.config)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused rows per target, reason and offending value."""
    return recovery.quarantine_summary(Tables(spark, tables_dir).read("refused_rows"))
