"""What a crash or a refused row left behind: loads against the ledger, jobs to recover, refusals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JOB = ["target", "job_id"]


def _steps(ledger: DataFrame) -> DataFrame:
    """Each job's ledger rows, repeated ones once, with the rows that each added."""
    once = ledger.select(*JOB, "seq", "rows", "lastseq").dropDuplicates([*JOB, "seq"])
    before = F.lag("rows", 1, 0).over(Window.partitionBy(*JOB).orderBy("seq"))
    return once.withColumn("recorded_rows", F.col("rows") - before)


def warehouse_loads(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every load found (data files of one target, job and seq) against the batch that recorded it.

    status is ok, differs (other row counts), orphan (a load without a batch) or missing (a batch
    without files).
    """
    loads = files.groupBy(*JOB, "seq").agg(F.count("*").alias("files"), F.sum("row_count").alias("loaded_rows"))
    batches = _steps(ledger).where("recorded_rows > 0").select(*JOB, "seq", "recorded_rows")
    status = (F.when(F.col("recorded_rows").isNull(), "orphan").when(F.col("files").isNull(), "missing")
              .when(F.col("loaded_rows") == F.col("recorded_rows"), "ok").otherwise("differs"))
    return loads.join(batches, [*JOB, "seq"], "full").select(
        *JOB, "seq", F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"), "recorded_rows", status.alias("status"))


def recover_jobs(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each job with a load that is not ok: where it resumes and which files must go first.

    A job resumes at its last ledger row before the first batch that is missing or differs. Files
    of orphan loads and those written after that row are dropped.
    """
    loads = warehouse_loads(files, ledger)
    damaged = loads.groupBy(*JOB).agg(
        F.min(F.when(F.col("status").isin("missing", "differs"), F.col("seq"))).alias("broken"),
        F.count_if(F.col("status") != "ok").alias("faults")).where("faults > 0")
    sound = F.col("broken").isNull() | (F.col("seq") < F.col("broken"))
    points = (damaged.join(_steps(ledger), JOB, "left").groupBy(*JOB)
              .agg(F.max(F.when(sound, F.struct("seq", "rows", "lastseq"))).alias("at"))
              .select(*JOB, F.col("at.seq").alias("point"), "at.rows", "at.lastseq"))
    gone = (F.col("status") == "orphan") | F.col("point").isNull() | (F.col("seq") > F.col("point"))
    return points.join(loads, JOB).groupBy(*JOB, F.col("point").alias("resume_seq"), "rows", "lastseq").agg(
        F.coalesce(F.sum(F.when(gone, F.col("files"))), F.lit(0)).alias("dropped_files"),
        F.coalesce(F.sum(F.when(gone, F.col("loaded_rows"))), F.lit(0)).alias("dropped_rows"),
    ).withColumnRenamed("resume_seq", "seq")


def removable_files(files: DataFrame, ledger: DataFrame, config: DataFrame) -> DataFrame:
    """Data files that nobody can need any more: file_id, target, reason and size_bytes.

    reason is replaced (in a target that ``config`` replaces, at least two later stages have replaced the
    file's stage, so it is neither the current version nor the one before) or orphan (no batch recorded
    the load). Files of jobs that wait or run are never listed.
    """
    jobs = ledger.groupBy(*JOB).agg(F.max_by(F.struct("stage_id", "stage_ts", "state", "rows"), "seq").alias("j")).select(*JOB, "j.*")
    stages = jobs.groupBy("target", "stage_id").agg(
        F.max("stage_ts").alias("at"), F.bool_or((F.col("state") == "completed") | (F.col("rows") > 0)).alias("wrote"),
    ).select("target", "stage_id", "wrote", F.struct("at", "stage_id").alias("place"))
    current = stages.where("wrote").groupBy("target").agg(F.max("place").alias("current"))
    before = (stages.where("wrote").join(current, "target").where(F.col("place") < F.col("current"))
              .groupBy("target").agg(F.max("place").alias("before")))
    replaces = config.where("trunc").select(F.lower("target").alias("name")).distinct()
    outdated = (stages.join(before, "target").where(F.col("place") < F.col("before"))
                .join(replaces, F.lower("target") == F.col("name"), "left_semi")
                .select("target", "stage_id", F.lit(True).alias("outdated")))
    recorded = _steps(ledger).where("recorded_rows > 0").select(*JOB, "seq", F.lit(True).alias("recorded"))
    reason = F.when(F.col("outdated"), "replaced").when(F.col("recorded").isNull(), "orphan")
    return (files.join(jobs.select(*JOB, "stage_id", "state"), JOB, "left").join(outdated, ["target", "stage_id"], "left")
            .join(recorded, [*JOB, "seq"], "left")
            .where(F.col("state").isNull() | ~F.col("state").isin("pending", "running"))
            .select("file_id", "target", reason.alias("reason"), "size_bytes").where("reason IS NOT NULL"))


def quarantine_summary(refused: DataFrame) -> DataFrame:
    """Refused rows per target and violation, and the first row refused for each.

    ``refused`` has refused_id, target, source_key, violations and refused_at. Rows with one
    refused_id are one refused row, and a row without violations counts as one of unknown reason.
    """
    once = refused.dropDuplicates(["refused_id"])
    unknown = F.when(F.size("violations") > 0, F.col("violations"))
    each = once.select("refused_id", "target", "source_key", "refused_at", F.explode_outer(unknown).alias("v")).select(
        "refused_id", "target", "source_key", "refused_at", "v.reason", "v.column_name", "v.value").distinct()
    first = F.min(F.struct("refused_at", "refused_id", "source_key"))
    found = each.groupBy("target", "reason", "column_name", "value").agg(
        F.count("*").alias("rows"), first.alias("first"))
    reasons = each.select("target", "reason", "refused_id").distinct().groupBy("target", "reason").agg(
        F.count("*").alias("reason_rows")).withColumnsRenamed({"target": "t", "reason": "r"})
    return found.join(reasons, F.col("target").eqNullSafe(F.col("t")) & F.col("reason").eqNullSafe(F.col("r"))).select(
        "target", "reason", "column_name", "value", "rows", "reason_rows",
        F.col("first.refused_at").alias("first_refused_at"), F.col("first.refused_id").alias("first_id"),
        F.col("first.source_key").alias("first_key"))
