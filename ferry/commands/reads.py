"""Jobs that read sources and control tables and write nothing.

Each takes ``(spark, tables_dir)``; the movement, account and audit extracts
are the sources and the config rows say how each would be copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.commands.context import Tables
from ferry.functions.identifiers import col
from ferry.operators import batches, checks, columns, profiles, rows
from ferry.operators.ledger import last_watermarks
from ferry.sources.tables import scan_table as _scan

MOVEMENTS, ACCOUNTS, AUDIT = "src_movements", "src_accounts", "src_audit"
DEST_MOVEMENTS, DEST_ACCOUNTS, DEST_VOID = "dest_movements", "dest_accounts", "dest_movements_void"


def part_marks(t: Tables, target: str, parts: int, default: int | None = 0) -> dict[int, int | None]:
    """Largest ledger mark per part of a target (one value per part)."""
    got = {r["part"]: r["lastseq"] for r in
           last_watermarks(t.ledger.where(F.col("target") == target)).collect()}
    return {p: got.get(p, default) for p in range(parts)}


def scan_table(spark: SparkSession, tables_dir: str, name: str = ACCOUNTS) -> DataFrame:
    """Every stored row of a named table, exactly as stored."""
    return _scan(spark, name, tables_dir)


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement rows projected onto the movement target's declared columns."""
    t = Tables(spark, tables_dir)
    return columns.align_columns(t.read(MOVEMENTS), t.catalog.get(DEST_MOVEMENTS))


def convert_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement rows with every comment template applied."""
    t = Tables(spark, tables_dir)
    src = t.read(MOVEMENTS)
    return columns.convert_columns(spark, src, columns.templates_of(src, t.catalog.get(MOVEMENTS)))


def convert_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account flags read from boolean text; unknown spellings fail the job."""
    t = Tables(spark, tables_dir)
    out = columns.convert_booleans(t.read(ACCOUNTS), t.catalog.get(DEST_ACCOUNTS), on_invalid="error")
    return out.select("account_id", "is_active")


def cast_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted movements cast to the target's types, with failing columns named."""
    t = Tables(spark, tables_dir)
    out = columns.cast_to_target(spark, t.read(MOVEMENTS), t.catalog.get(DEST_MOVEMENTS),
                                 t.catalog.get(MOVEMENTS), keep=("extracted_at",))
    return out.select("movement_id", "extracted_at", "quantity", "is_reversal", "status", "failed")


def filter_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements passing the void-movement copy's condition, as stored."""
    t = Tables(spark, tables_dir)
    return rows.filter_condition(t.read(MOVEMENTS), t.config_row(DEST_VOID).condition)


def filter_after_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements above the recorded mark of their part (4 parts)."""
    t = Tables(spark, tables_dir)
    marks = part_marks(t, DEST_MOVEMENTS, 4, default=None)
    out = rows.filter_after_key(t.read(MOVEMENTS), "movement_id", marks, 4)
    return out.select("movement_id", "part", "extracted_at")


def split_modulo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movement tagged with its key-modulo part (4 parts)."""
    t = Tables(spark, tables_dir)
    return rows.split_modulo(t.read(MOVEMENTS), "movement_id", 4).select(
        "movement_id", "extracted_at", "part")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    required = [c.name for c in t.catalog.get(DEST_MOVEMENTS).columns if c.not_null]
    return checks.check_not_null(t.read(MOVEMENTS), required, ["movement_id", "extracted_at"])


def check_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    expr = t.catalog.get(DEST_MOVEMENTS).column("limit").check_expr
    return checks.check_predicate(t.read(MOVEMENTS), expr).select("movement_id", "extracted_at", col("limit"))


def check_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.check_key(t.read(MOVEMENTS), "movement_id", t.read(DEST_MOVEMENTS))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.check_references(t.read(MOVEMENTS), "account_id", t.read(ACCOUNTS), "account_id")


def count_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows still to copy per part of the movement load."""
    t = Tables(spark, tables_dir)
    cfg = t.config_row(DEST_MOVEMENTS)
    marks = part_marks(t, DEST_MOVEMENTS, cfg.parts)
    return rows.count_pending(t.read(MOVEMENTS), cfg.pkey, cfg.parts, cfg.condition, marks)


def next_batch(spark: SparkSession, tables_dir: str, n: int | None = 1000) -> DataFrame:
    """The next 1000 movements above the target's largest key, ties kept."""
    t = Tables(spark, tables_dir)
    mark = t.read(DEST_MOVEMENTS).agg(F.max("movement_id")).collect()[0][0]
    out = rows.next_batch(t.read(MOVEMENTS), "movement_id", mark, n)
    return out.select(F.col("position").cast("int").alias("position"), "movement_id", "extracted_at")


def latest_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rows.latest_row_per_key(t.read(MOVEMENTS), "movement_id", "extracted_at")


def _account_parents(t: Tables) -> DataFrame:
    """Parent keys a movement may reference: loadable accounts (key above 0)."""
    return t.read(ACCOUNTS).where(F.col("account_id") > 0).select("account_id")


def check_target_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per declared constraint of the movement target, zeros included."""
    t = Tables(spark, tables_dir)
    return checks.constraint_report(
        spark, t.read(MOVEMENTS), t.catalog.get(DEST_MOVEMENTS), t.catalog.get(MOVEMENTS),
        key="movement_id", existing=t.read(DEST_MOVEMENTS),
        parents={"account_id": _account_parents(t)})


def conversion_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.conversion_errors(spark, t.folder, t.config, t.catalog)


def batch_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key range and size of every batch the movement load would commit."""
    t = Tables(spark, tables_dir)
    cfg = t.config_row(DEST_MOVEMENTS)
    marks = part_marks(t, DEST_MOVEMENTS, cfg.parts)
    return batches.batch_boundaries(t.read(MOVEMENTS), cfg.pkey, cfg.parts, cfg.condition,
                                    marks, cfg.batchsize)


def approx_batch_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cfg = t.config_row(DEST_MOVEMENTS)
    marks = part_marks(t, DEST_MOVEMENTS, cfg.parts)
    return batches.approx_batch_boundaries(t.read(MOVEMENTS), cfg.pkey, cfg.parts, cfg.condition,
                                           marks, cfg.batchsize)


def key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.key_profile(t.folder, t.config)


def part_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.part_skew(t.folder, t.config)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.approx_distinct_keys(t.folder, t.config)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.duplicate_rows(t.folder, [ACCOUNTS, MOVEMENTS, AUDIT])


def watermark_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.watermark_lag(t.folder, t.config, t.ledger)


def late_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.late_key_rows(t.read(MOVEMENTS), "movement_id", "extracted_at", 4,
                                  t.ledger.where(F.col("target") == DEST_MOVEMENTS))


def reconcile_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.reconcile_keys(t.read(MOVEMENTS), t.read(DEST_MOVEMENTS), "movement_id")


def reconcile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.reconcile_rows(spark, t.read(MOVEMENTS), t.read(DEST_MOVEMENTS),
                                   t.catalog.get(DEST_MOVEMENTS), t.catalog.get(MOVEMENTS),
                                   "movement_id", "extracted_at")


def verify_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.verify_marks(t.read(DEST_MOVEMENTS), "movement_id", 4,
                                 part_marks(t, DEST_MOVEMENTS, 4))
