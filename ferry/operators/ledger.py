"""The job ledger: an append-only history with one row per job state change.

A job's state is its row with the highest ``seq``; repeated writes of the same
row count once. Everything here is a lazy DataFrame over the ledger, so the
same code serves a small control table and a long-lived ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ferry.spec import parse_type

LEDGER_COLUMNS = [
    ("job_id", "BIGINT"), ("stage_id", "BIGINT"), ("target", "STRING"), ("part", "INT"),
    ("seq", "INT"), ("state", "STRING"), ("lastseq", "BIGINT"), ("rows", "BIGINT"),
    ("total", "BIGINT"), ("elapsed_us", "BIGINT"), ("ts", "TIMESTAMP_NTZ"),
    ("stage_ts", "TIMESTAMP_NTZ"), ("recorded_at", "TIMESTAMP_NTZ"),
]
# Options frozen when a stage is planned, and load bookkeeping.
OPTION_COLUMNS = [
    ("source", "STRING"), ("pkey", "STRING"), ("parts", "INT"), ("mode", "STRING"),
    ("condition", "STRING"), ("batchsize", "INT"), ("start_after", "BIGINT"),
    ("run_order", "INT"), ("batch", "INT"), ("replaced", "BOOLEAN"), ("error", "STRING"),
    ("rejected", "BIGINT"),
]
LEDGER_SCHEMA = T.StructType([T.StructField(n, parse_type(t)) for n, t in LEDGER_COLUMNS])
FULL_LEDGER_SCHEMA = T.StructType([T.StructField(n, parse_type(t))
                                   for n, t in LEDGER_COLUMNS + OPTION_COLUMNS])

STATES = ("running", "failed", "pending", "completed")


def state_rank(state: Column) -> Column:
    """Rank in the order running < failed < pending < completed."""
    return (F.when(state == "running", 0).when(state == "failed", 1)
            .when(state == "pending", 2).when(state == "completed", 3))


def _rank_to_state(rank: Column) -> Column:
    return (F.when(rank == 0, "running").when(rank == 1, "failed")
            .when(rank == 2, "pending").when(rank == 3, "completed"))


def latest_jobs(ledger: DataFrame, with_changes: bool = False) -> DataFrame:
    """One row per job: its row with the highest seq, every column kept.

    A grouped ``max_by`` (partial aggregation, no sort), so arrival order and
    repeated writes do not matter. ``with_changes`` adds the number of
    distinct seq values as ``changes``.
    """
    others = [c for c in ledger.columns if c != "job_id"]
    packed = F.struct(*[F.col(c) for c in others])
    aggs = [F.max_by(packed, F.col("seq")).alias("__row")]
    if with_changes:
        aggs.append(F.count_distinct("seq").cast("int").alias("changes"))
    out = ledger.groupBy("job_id").agg(*aggs)
    cols = [F.col("job_id")] + [F.col("__row")[c].alias(c) for c in others]
    if with_changes:
        cols.append(F.col("changes"))
    return out.select(*cols)


def elapsed_seconds(elapsed_us: Column) -> Column:
    """Exact seconds as DECIMAL(20,6)."""
    return (elapsed_us.cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(20,6)")


def job_rate(rows: Column, elapsed_us: Column) -> Column:
    """rows per second rounded half up to 2 places; NULL for NULL or zero time."""
    secs = elapsed_seconds(elapsed_us)
    return F.when(elapsed_us > 0, F.round(rows.cast("decimal(20,0)") / secs, 2)).cast("decimal(38,2)")


def transfer_report(jobs: DataFrame) -> DataFrame:
    """Progress per (stage_id, target) from the latest row of each job.

    Columns: stage_id, target, job_start, state, rows, total, elapsed_s, rate,
    progress, eti_s, eta. ``rate`` sums each job's rounded rate; ``progress``
    is rows / total truncated to 2 places; ``eti_s`` is total / rate in hours
    truncated to 2 places, given in seconds.
    """
    per_job = jobs.select(
        "stage_id", "target", "ts", "state", "rows", "total", "elapsed_us",
        job_rate(F.col("rows"), F.col("elapsed_us")).alias("job_rate"))
    g = per_job.groupBy("stage_id", "target").agg(
        F.min("ts").alias("job_start"),
        F.min(state_rank(F.col("state"))).alias("rank"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("total").cast("bigint").alias("total"),
        F.max("elapsed_us").alias("max_us"),
        F.sum("job_rate").cast("decimal(38,2)").alias("rate"),
    )
    # Integer division keeps the truncations exact: decimal division would
    # round to 6 places first and could lift 0.2999999 to 0.30.
    eti = F.expr("CASE WHEN total IS NOT NULL AND rate > 0 THEN "
                 "36 * ((total * 100) div (CAST(rate * 100 AS BIGINT) * 36)) END")
    progress = F.expr("CASE WHEN total > 0 THEN "
                      "CAST((rows * 100) div total AS DECIMAL(38,0)) / 100 END")
    return g.select(
        "stage_id", "target", "job_start",
        _rank_to_state(F.col("rank")).alias("state"),
        "rows", "total",
        elapsed_seconds(F.col("max_us")).alias("elapsed_s"),
        "rate",
        progress.cast("decimal(38,2)").alias("progress"),
        eti.cast("bigint").alias("eti_s"),
        F.when(eti.isNotNull(), F.timestamp_add("SECOND", eti.cast("bigint"), F.col("job_start")))
        .alias("eta"),
    )


def last_watermarks(ledger: DataFrame) -> DataFrame:
    """Highest committed key per (target, part) over all rows, any stage or state."""
    return ledger.groupBy("target", "part").agg(F.max("lastseq").cast("bigint").alias("lastseq"))


def marks_of_other_parts(ledger: DataFrame, parts: dict[str, int]) -> dict[str, dict[int, dict[int, int]]]:
    """Marks that jobs left under part counts other than a target's present one.

    ``parts`` gives the present part count of each target. Returns target -> part count -> part -> mark,
    one value for each part that a target ever had. Rows that don't tell their part count are left out.
    """
    out: dict[str, dict[int, dict[int, int]]] = {}
    rows = ledger.where(F.col("target").isin(sorted(parts)) & F.col("parts").isNotNull() & (F.col("lastseq") > 0))
    for r in rows.groupBy("target", "parts", "part").agg(F.max("lastseq").alias("mark")).collect():
        if r["parts"] != parts[r["target"]]:
            out.setdefault(r["target"], {}).setdefault(r["parts"], {})[r["part"]] = int(r["mark"])
    return out


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One row per job with its latest state and its number of changes."""
    return latest_jobs(ledger.select(*[c for c, _ in LEDGER_COLUMNS]), with_changes=True)


def failed_jobs(ledger: DataFrame) -> DataFrame:
    jobs = latest_jobs(ledger.select(*[c for c, _ in LEDGER_COLUMNS]))
    return jobs.where(F.col("state") == "failed").select(
        "job_id", "stage_id", "target", "part", "rows", "lastseq", "total",
        F.col("total").isNull().alias("before_count"))


def latest_stage_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs of each target's latest stage (largest stage_ts, then stage_id)."""
    stages = jobs.groupBy("target").agg(
        F.max(F.struct("stage_ts", "stage_id")).alias("__latest"))
    return (jobs.join(stages, "target")
            .where((F.col("stage_ts") == F.col("__latest.stage_ts"))
                   & (F.col("stage_id") == F.col("__latest.stage_id")))
            .drop("__latest"))


def resume_plan(ledger: DataFrame) -> DataFrame:
    jobs = latest_stage_jobs(latest_jobs(ledger.select(*[c for c, _ in LEDGER_COLUMNS])))
    return jobs.where(F.col("state").isin("pending", "running", "failed")).select(
        "job_id", "stage_id", "target", "part", "state",
        F.col("lastseq").alias("resume_after"), "rows",
        F.col("total").isNull().alias("needs_count"))


def stage_summary(ledger: DataFrame) -> DataFrame:
    jobs = latest_jobs(ledger.select(*[c for c, _ in LEDGER_COLUMNS]))
    counts = [F.count_if(F.col("state") == s).cast("bigint").alias(s)
              for s in ("completed", "failed", "running", "pending")]
    return jobs.groupBy("stage_id").agg(
        F.min("stage_ts").alias("stage_ts"),
        F.count_distinct("target").cast("bigint").alias("targets"),
        F.count(F.lit(1)).cast("bigint").alias("jobs"),
        *counts,
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("ts").alias("first_start"))


def target_throughput(ledger: DataFrame) -> DataFrame:
    jobs = latest_jobs(ledger.select(*[c for c, _ in LEDGER_COLUMNS]))
    done = jobs.where((F.col("state") == "completed") & F.col("ts").isNotNull())
    g = done.groupBy("target", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("jobs"),
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum(F.coalesce("elapsed_us", F.lit(0))).cast("double") / 1e6).alias("seconds"))
    return g.withColumn("rows_per_second",
                        F.when(F.col("seconds") != 0, F.col("rows") / F.col("seconds")))


def job_rates(ledger: DataFrame) -> DataFrame:
    jobs = latest_jobs(ledger.select(*[c for c, _ in LEDGER_COLUMNS]))
    return jobs.select("job_id", "target", "part", "state", "rows",
                       elapsed_seconds(F.col("elapsed_us")).alias("elapsed_s"),
                       job_rate(F.col("rows"), F.col("elapsed_us")).alias("rate"))


def slow_jobs(ledger: DataFrame) -> DataFrame:
    """Completed jobs under half their target's median rate (exact median)."""
    jobs = latest_jobs(ledger.select(*[c for c, _ in LEDGER_COLUMNS]))
    done = jobs.where((F.col("state") == "completed") & (F.col("elapsed_us") > 0)).select(
        "job_id", "target", (F.col("rows") / (F.col("elapsed_us") / 1e6)).alias("rate"))
    med = done.groupBy("target").agg(F.median("rate").alias("median_rate"))
    return (done.join(med, "target").where(F.col("rate") < F.col("median_rate") / 2)
            .select("job_id", "target", "rate", "median_rate"))


def duration_model(ledger: DataFrame) -> DataFrame:
    """Least-squares line of elapsed seconds on rows, per target.

    Uses Spark's numerically stable population (co)variances.
    """
    jobs = latest_jobs(ledger.select(*[c for c, _ in LEDGER_COLUMNS]))
    train = jobs.where((F.col("state") == "completed") & F.col("elapsed_us").isNotNull()).select(
        "target", F.col("rows").cast("double").alias("x"),
        (F.col("elapsed_us") / 1e6).alias("y"))
    g = train.groupBy("target").agg(
        F.count(F.lit(1)).cast("bigint").alias("jobs"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    intercept = F.when(F.col("vx") > 0, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx")) \
        .otherwise(F.col("my"))
    r2 = (F.when(F.col("vy") == 0, F.lit(None).cast("double"))
          .when(F.col("vx") == 0, F.lit(0.0))
          .otherwise(F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))))
    return g.select("target", "jobs", intercept.alias("intercept_s"),
                    slope.alias("seconds_per_row"), r2.alias("r2"))


def eta_forecast(ledger: DataFrame) -> DataFrame:
    model = duration_model(ledger)
    jobs = latest_stage_jobs(latest_jobs(ledger.select(*[c for c, _ in LEDGER_COLUMNS])))
    open_jobs = jobs.where(F.col("state").isin("pending", "running") & F.col("total").isNotNull())
    remaining = F.greatest(F.col("total") - F.col("rows"), F.lit(0)).cast("bigint")
    out = open_jobs.select("job_id", "target", "part", remaining.alias("remaining_rows"))
    return (out.join(model.select("target", "seconds_per_row"), "target", "left")
            .select("job_id", "target", "part", "remaining_rows",
                    F.when(F.col("seconds_per_row").isNotNull(), F.greatest(
                        F.col("seconds_per_row") * F.col("remaining_rows"), F.lit(0.0)))
                    .alias("predicted_s")))


def ledger_consistency(ledger: DataFrame) -> DataFrame:
    """(job_id, problem, first_seq) for every job whose history breaks a rule."""
    rows = ledger.select(*[c for c, _ in LEDGER_COLUMNS]).distinct()
    per_job = rows.groupBy("job_id").agg(
        F.count_distinct("seq").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
        F.count_distinct(F.struct("stage_id", "target", "part", "stage_ts")).alias("ids"))
    per_seq = rows.groupBy("job_id", "seq").agg(F.count(F.lit(1)).alias("versions"))
    conflict = (per_seq.where(F.col("versions") > 1).groupBy("job_id")
                .agg(F.min("seq").alias("first_seq")).withColumn("problem", F.lit("conflict")))
    gap = (per_job.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")))
           .select("job_id", F.lit(1).alias("first_seq"), F.lit("seq_gap").alias("problem")))
    ident = (per_job.where(F.col("ids") > 1)
             .select("job_id", F.lit(1).alias("first_seq"), F.lit("identity").alias("problem")))
    bad = (rows.where(~F.coalesce(F.col("state").isin(*STATES), F.lit(False)))
           .groupBy("job_id").agg(F.min("seq").alias("first_seq"))
           .withColumn("problem", F.lit("bad_state")))
    earlier = Window.partitionBy("job_id").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    hist = rows.select("job_id", "seq", "rows", "lastseq",
                       F.max("rows").over(earlier).alias("prev_rows"),
                       F.max("lastseq").over(earlier).alias("prev_mark"))
    rows_down = (hist.where(F.col("rows") < F.col("prev_rows")).groupBy("job_id")
                 .agg(F.min("seq").alias("first_seq")).withColumn("problem", F.lit("rows_down")))
    mark_down = (hist.where(F.col("lastseq") < F.col("prev_mark")).groupBy("job_id")
                 .agg(F.min("seq").alias("first_seq")).withColumn("problem", F.lit("mark_down")))
    first = (rows.where((F.col("seq") == 1) & (F.col("state") != "pending"))
             .select("job_id").distinct()
             .select("job_id", F.lit(1).alias("first_seq"), F.lit("not_pending_first").alias("problem")))
    out = conflict.select("job_id", "problem", "first_seq")
    for d in (gap, ident, bad, rows_down, mark_down, first):
        out = out.unionByName(d.select("job_id", "problem", "first_seq"))
    return out.select("job_id", "problem", F.col("first_seq").cast("int").alias("first_seq"))


def config_drift(ledger: DataFrame, config: DataFrame) -> DataFrame:
    """Part count each target's latest stage ran against the configured one."""
    rows = ledger.select("target", "stage_id", "stage_ts", "part")
    latest = rows.groupBy("target").agg(F.max(F.struct("stage_ts", "stage_id")).alias("l"))
    used = (rows.join(latest, "target")
            .where((F.col("stage_ts") == F.col("l.stage_ts")) & (F.col("stage_id") == F.col("l.stage_id")))
            .groupBy("target", "stage_id").agg(F.count_distinct("part").cast("int").alias("ledger_parts")))
    cfg = config.select(F.lower("target").alias("__t"), F.col("parts").cast("int").alias("config_parts"))
    cfg = cfg.groupBy("__t").agg(F.max("config_parts").alias("config_parts"))
    out = used.join(cfg, F.lower(used["target"]) == cfg["__t"], "left")
    return out.select("target", "stage_id", "ledger_parts", "config_parts",
                      (F.col("config_parts").isNull()
                       | (F.col("config_parts") != F.col("ledger_parts"))).alias("changed"))


def tune_batch_size(ledger: DataFrame, config: DataFrame, target_seconds: float = 60.0) -> DataFrame:
    """Batch size per target that keeps a committed batch near ``target_seconds``.

    A batch shows in the ledger as a running row whose rows and elapsed time
    grew since the job's previous row. Each stage gives a rate (rows over
    seconds of its batches); the rates are smoothed across stages with weights
    halving per older stage, so the suggestion follows the latest loads while
    damping one noisy stage.
    """
    rows = ledger.select(*[c for c, _ in LEDGER_COLUMNS]).distinct()
    w = Window.partitionBy("job_id").orderBy("seq")
    steps = rows.select("job_id", "stage_id", "stage_ts", "target", "state", "rows", "elapsed_us",
                        F.lag("rows").over(w).alias("prev_rows"),
                        F.lag("elapsed_us").over(w).alias("prev_us"))
    batches = steps.where((F.col("state") == "running") & (F.col("rows") > F.col("prev_rows"))
                          & (F.col("elapsed_us") > F.col("prev_us"))).select(
        "target", "stage_id", "stage_ts", (F.col("rows") - F.col("prev_rows")).alias("n"),
        ((F.col("elapsed_us") - F.col("prev_us")) / 1e6).alias("s"))
    per_stage = batches.groupBy("target", "stage_id", "stage_ts").agg(
        F.count(F.lit(1)).alias("batches"), (F.sum("n") / F.sum("s")).alias("rate"))
    recent = Window.partitionBy("target").orderBy(F.col("stage_ts").desc(), F.col("stage_id").desc())
    weighted = per_stage.withColumn("w", F.pow(F.lit(0.5), F.row_number().over(recent) - 1))
    smooth = weighted.groupBy("target").agg(
        F.count(F.lit(1)).cast("bigint").alias("stages_measured"),
        F.sum("batches").cast("bigint").alias("batches_measured"),
        (F.sum(F.col("rate") * F.col("w")) / F.sum("w")).alias("rows_per_second"))
    cfg = config.groupBy(F.lower("target").alias("__t")).agg(F.max("batchsize").alias("current_batchsize"))
    out = smooth.join(cfg, F.lower(smooth["target"]) == cfg["__t"], "left")
    suggested = F.greatest(
        F.lit(1), F.round(F.col("rows_per_second") * F.lit(target_seconds))).cast("bigint")
    return out.select("target", F.col("current_batchsize").cast("int").alias("current_batchsize"),
                      "stages_measured", "batches_measured", "rows_per_second",
                      F.lit(float(target_seconds)).alias("target_seconds"),
                      suggested.alias("suggested_batchsize"))
