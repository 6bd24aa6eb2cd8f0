"""Streaming copies and a streaming progress report.

Arrival decides what is copied, not the key: every row that arrives after the
checkpointed offsets is delivered, late low keys included. Each micro-batch
is written as its own ``_load=stream-<batch id>`` partition with dynamic
partition overwrite, so a micro-batch replayed after a restart replaces the
rows its first attempt left and no row is doubled.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferry.functions.identifiers import col
from ferry.loads.warehouse import LOAD, Warehouse
from ferry.operators.checks import violation_counts, violation_flags
from ferry.operators.columns import conform, target_columns
from ferry.operators.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA, latest_jobs, transfer_report
from ferry.operators.rows import filter_condition
from ferry.sources.fs import is_dir
from ferry.spec import TableDecl


def read_stream(spark: SparkSession, folder: str, name: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of the files that land for it.

    ``<folder>/<name>.parquet`` may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


class StreamLedger:
    """Ledger rows of a streaming job, one for each micro-batch.

    A row's seq is derived from the batch id, so a replayed micro-batch finds its row written. Without a
    ``job_id`` the target's name gives one.
    """

    def __init__(self, warehouse: Warehouse, target: str, condition: str | None, job_id: int | None = None,
                 stage_id: int = 0):
        self.warehouse, self.target, self.condition, self.stage_id = warehouse, target, condition, stage_id
        self.job_id = crc32(target.encode()) if job_id is None else job_id
        self._record(1, "pending", 0, 0)

    def _record(self, seq: int, state: str, rows: int, batch_no: int) -> None:
        known = self.warehouse.ledger().where(F.col("job_id") == self.job_id).agg(
            F.min("stage_ts"), F.count_if(F.col("seq") == seq)).first()
        if known[1]:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.warehouse.append_ledger([dict(
            job_id=self.job_id, stage_id=self.stage_id, target=self.target, part=0, seq=seq, state=state, lastseq=0,
            rows=rows, total=None, elapsed_us=None, ts=None if state == "pending" else now,
            stage_ts=known[0] or now, recorded_at=now, mode="append", condition=self.condition,
            batch=batch_no, replaced=False)])

    def add(self, batch_id: int, written: int) -> None:
        """Record a micro-batch by the running total of rows."""
        before = (self.warehouse.ledger()
                  .where((F.col("job_id") == self.job_id) & (F.col("batch") < batch_id + 1))
                  .agg(F.max_by("rows", "batch")).collect()[0][0])
        self._record(batch_id + 2, "running", int(before or 0) + written, batch_id + 1)


def stream_copy(spark: SparkSession, stream: DataFrame, warehouse: Warehouse, target: str,
                decl: TableDecl, checkpoint: str, condition: str | None = None,
                source_decl: TableDecl | None = None, job_id: int | None = None, stage_id: int = 0,
                available_now: bool = True) -> StreamingQuery:
    """Copy arriving rows that pass ``condition`` into ``target``, converted.

    Every micro-batch also appends a ledger row with the running total of rows.
    A micro-batch with a row that breaks a declared constraint fails as a
    whole, and the stream stops there.
    """
    ledger = StreamLedger(warehouse, target, condition, job_id, stage_id)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = filter_condition(batch, condition)
        conformed = conform(spark, rows, decl, source_decl, allow_missing=True)
        load_id = f"stream-{batch_id}"
        key = next(iter(decl.key_columns), None)
        earlier = None
        if key is not None and warehouse.has_target(target):
            earlier = warehouse.read_target(target, decl, with_load=True).where(F.col(LOAD) != load_id)
        found = violation_counts(violation_flags(conformed, decl, key, earlier, {}))
        if broken := {name: count for name, count in found.items() if count}:
            raise ValueError(f"{target}: arriving rows break constraints {broken}")
        obs = Observation(f"stream_{target}_{batch_id}")
        payload = conformed.observe(obs, F.count(F.lit(1)).alias("rows")).select(
            *[col(c) for c in target_columns(conformed)])
        warehouse.write_load(target, payload, load_id, replace=False)
        ledger.add(batch_id, int(obs.get.get("rows") or 0))

    writer = (stream.writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint).queryName(f"copy_{target}_{ledger.job_id}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_progress(spark: SparkSession, ledger_stream: DataFrame, out_path: str,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each job's latest ledger row (highest seq seen) as state; emit changes.

    The per-job state lives in the stream's checkpoint. Each micro-batch
    writes the jobs it changed to ``out_path`` as one partition; the report is
    :func:`transfer_report` over the latest row per job of those partitions.
    """
    cols = [c for c, _ in LEDGER_COLUMNS if c != "job_id"]
    latest = ledger_stream.groupBy("job_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("seq")).alias("r"))
    flat = latest.select("job_id", *[F.col("r." + c).alias(c) for c in cols])

    def land(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_load", F.lit(str(batch_id))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_load").parquet(out_path))

    writer = (flat.writeStream.outputMode("update").foreachBatch(land)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def progress_report(spark: SparkSession, out_path: str) -> DataFrame:
    """transfer_report over the job states a progress stream has landed."""
    schema = T.StructType(list(LEDGER_SCHEMA.fields) + [T.StructField("_load", T.StringType())])
    jobs = spark.read.schema(schema).parquet(out_path).drop("_load")
    return transfer_report(latest_jobs(jobs))
