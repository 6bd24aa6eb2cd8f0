"""Progress report arithmetic, ledger rules and streaming restarts on small built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ferry.commands.loads import copy_void_movements
from ferry.commands.streams import stream_movements_sync
from ferry.loads.warehouse import Warehouse
from ferry.operators.ledger import (LEDGER_SCHEMA, ledger_consistency, latest_jobs,
                                    transfer_report)
from ferry.operators.recovery import removable_files
from ferry.spec import ColumnDecl, TableDecl
from ferry.streaming.mirror import Mirror, mirror_stream
from ferry.streaming.sync import read_stream, stream_copy

T0 = dt.datetime(2024, 1, 1)


def job(job_id, target, part, state, ts_s, rows, total, elapsed_s, seq=1):
    ts = None if ts_s is None else T0 + dt.timedelta(seconds=ts_s)
    us = None if elapsed_s is None else int(elapsed_s * 1_000_000)
    return (job_id, 1, target, part, seq, state, 0, rows, total, us, ts, T0, T0)


def test_report_arithmetic(spark):
    rows = [job(1, "a", 0, "running", 0, 500, 1000, 100), job(2, "a", 1, "failed", 10, 250, 1000, 200),
            job(3, "b", 0, "completed", 0, 100, 100, 3), job(4, "b", 1, "pending", None, 0, None, None),
            job(5, "c", 0, "completed", 0, 0, 0, 1), job(6, "d", 0, "pending", None, 0, None, None)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = {r.target: r for r in transfer_report(latest_jobs(ledger)).collect()}
    a, b, c, d = got["a"], got["b"], got["c"], got["d"]
    assert (a.state, a.rows, a.total, a.rate, a.progress, a.eti_s) == (
        "running", 750, 2000, Decimal("6.25"), Decimal("0.37"), 288)
    assert a.eta == T0 + dt.timedelta(seconds=288) and a.elapsed_s == Decimal("200.000000")
    assert (b.state, b.rate, b.progress, b.eti_s) == ("pending", Decimal("33.33"), Decimal("1.00"), 0)
    assert (c.state, c.rate, c.progress, c.eti_s, c.eta) == ("completed", Decimal("0.00"), None, None, None)
    assert (d.state, d.total, d.rate, d.progress, d.eti_s) == ("pending", None, None, None, None)


def test_latest_row_wins_whatever_the_arrival_order(spark):
    rows = [job(1, "a", 0, "completed", 0, 10, 10, 1, seq=3), job(1, "a", 0, "pending", None, 0, None, None, seq=1),
            job(1, "a", 0, "running", 0, 5, 10, 1, seq=2), job(1, "a", 0, "completed", 0, 10, 10, 1, seq=3)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    (r,) = latest_jobs(ledger).collect()
    assert (r.seq, r.state, r.rows) == (3, "completed", 10)
    assert ledger_consistency(ledger).count() == 0


def test_ledger_rules(spark):
    rows = [job(1, "a", 0, "running", 0, 0, None, None, seq=1),           # not pending first
            job(2, "a", 0, "pending", None, 0, None, None, seq=1),
            job(2, "a", 0, "running", 0, 10, 10, 1, seq=3),               # gap
            job(3, "a", 0, "pending", None, 5, None, None, seq=1),
            job(3, "a", 0, "running", 0, 4, None, None, seq=2),           # rows down
            job(4, "a", 0, "pending", None, 0, None, None, seq=1),
            job(4, "a", 0, "running", 0, 1, None, None, seq=1)]           # conflict
    got = {(r.job_id, r.problem): r.first_seq for r in ledger_consistency(
        spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert got[(1, "not_pending_first")] == 1
    assert got[(2, "seq_gap")] == 1
    assert got[(3, "rows_down")] == 2
    assert got[(4, "conflict")] == 1


def test_stream_copy_survives_restarts_without_doubling(spark, folder):
    # Two files arrive for one table; the stream stops after each and restarts.
    schema = "id BIGINT, status STRING"
    first = spark.createDataFrame([(1, "void"), (2, "ok"), (2, "ok"), (3, " VOID")], schema)
    second = spark.createDataFrame([(0, "void"), (4, "void")], schema)
    src = f"{folder}/src/events.parquet"
    first.coalesce(1).write.parquet(src)
    wh = Warehouse(spark, f"{folder}/wh")
    decl = TableDecl.from_schema("out", first.schema)
    ckpt = f"{folder}/ckpt"

    def run_once():
        stream = read_stream(spark, f"{folder}/src", "events", first.schema)
        stream_copy(spark, stream, wh, "out", decl, ckpt,
                    condition="lower(trim(status)) = 'void'").awaitTermination()

    run_once()
    run_once()  # nothing new: nothing added
    second.coalesce(1).write.mode("append").parquet(src)
    run_once()
    got = sorted(tuple(r) for r in wh.read_target("out", decl).collect())
    assert got == [(0, "void"), (1, "void"), (3, " VOID"), (4, "void")]


def test_mirror_is_the_same_in_any_order_and_after_restarts(spark, folder):
    # Made-up versions of four keys: 1 turns void, 2 was void before, 3 has no status, 0 has one version twice.
    versions = [(1, 1, "ok"), (1, 2, "VOID"), (2, 1, "void"), (2, 3, "new"), (2, 2, "old"), (3, 1, None), (0, 5, "ok"), (0, 5, "ok")]
    schema = "id BIGINT, at INT, status STRING"
    for name, order in {"there": versions, "back": versions[::-1]}.items():
        wh, frame = Warehouse(spark, f"{folder}/{name}/wh"), spark.createDataFrame([], schema)
        for number, version in enumerate(order):
            spark.createDataFrame([version], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}/rows.parquet")
            if number in (0, 4, 7):  # the stream stops in between, and then finds several files
                stream = read_stream(spark, f"{folder}/{name}", "rows", frame.schema, max_files_per_trigger=1)
                mirror_stream(stream, wh, "out", "id", "at", f"{folder}/{name}/ckpt",
                              "lower(trim(status)) <> 'void'").awaitTermination()
        mirror = Mirror(wh, "out", "id", "at")
        assert sorted(tuple(r) for r in mirror.read(frame.schema).collect()) == [(0, 5, "ok"), (2, 3, "new")]
        assert latest_jobs(wh.ledger()).first()["rows"] == len(versions) == len(mirror.published())
        assert len(mirror._folders(mirror.published())) == 1  # the eighth batch took in all before it


def test_removable_files_spare_the_last_two_versions(spark):
    def change(job_id, stage, state, rows, target="a", seq=2):
        at = T0 + dt.timedelta(days=stage)
        return (job_id, stage, target, 0, seq, state, 0, rows, rows, 1, at, at, at)

    ledger = spark.createDataFrame([
        change(1, 1, "completed", 5), change(2, 2, "completed", 5), change(3, 3, "failed", 0), change(4, 4, "completed", 5),
        change(5, 5, "running", 5), change(6, 1, "completed", 5, "b"), change(7, 2, "completed", 5, "b"),
        change(8, 3, "completed", 5, "b")], LEDGER_SCHEMA)
    files = spark.createDataFrame([
        (1, "a", 1, 2), (2, "a", 2, 2), (3, "a", 3, 2), (4, "a", 4, 2), (5, "a", 5, 3), (6, "b", 6, 2), (7, "b", 6, 9),
        (8, "a", 99, 1)], "file_id BIGINT, target STRING, job_id BIGINT, seq INT").withColumn("size_bytes", F.lit(10))
    config = spark.createDataFrame([("A", True), ("b", False)], "target STRING, trunc BOOLEAN")
    found = {r.file_id: r.reason for r in removable_files(files, ledger, config).collect()}
    # Stages 4 and 5 replaced the target last; stage 3 wrote nothing, and the job of file 5 still runs.
    assert found == {1: "replaced", 2: "replaced", 3: "replaced", 7: "orphan", 8: "orphan"}
    rest = files.where(~F.col("file_id").isin(list(found)))
    assert removable_files(rest, ledger, config).isEmpty()


def test_stream_batch_replay_replaces(spark, folder):
    wh = Warehouse(spark, f"{folder}/wh")
    rows = spark.range(3).select(F.col("id"))
    for _ in range(2):
        wh.write_load("out", rows, "stream-0", replace=False)
    assert wh.read_target("out", rows.schema).count() == 3


def test_stream_refuses_rows_that_break_constraints_and_keeps_a_sound_ledger(spark, folder):
    shelf = TableDecl("shelf", (ColumnDecl("sku", "BIGINT", 1, not_null=True, is_key=True),
                                ColumnDecl("colour", "STRING", 2, char_max=5)))
    wh = Warehouse(spark, f"{folder}/wh")
    schema = "sku BIGINT, colour STRING"

    def arrive(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/src/items.parquet")
        stream = read_stream(spark, f"{folder}/src", "items", spark.createDataFrame([], schema).schema)
        stream_copy(spark, stream, wh, "shelf", shelf, f"{folder}/ckpt").awaitTermination()

    arrive((1, "red"))
    arrive((2, "blue"))
    assert ledger_consistency(wh.ledger()).count() == 0
    with pytest.raises(Exception, match="char_max:colour"):
        arrive((3, "turquoise"))
    assert sorted(r.sku for r in wh.read_target("shelf", shelf).collect()) == [1, 2]


def test_stream_leaves_out_the_keys_that_copies_leave_out(spark, sf0001, folder):
    for name in ("transfer_config", "column_catalog", "job_ledger", "dest_movements"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    given = spark.read.parquet(f"{sf0001}/src_movements.parquet").limit(50)
    # Made-up void rows with a sentinel key, a negative one and none.
    odd = given.limit(3).withColumns({"status": F.lit("void"), "movement_id": F.element_at(
        F.array(F.lit(0), F.lit(-1), F.lit(None)), F.monotonically_increasing_id().cast("int") + 1).cast("bigint")})
    given.union(odd).write.parquet(f"{folder}/src_movements.parquet")
    streamed, copied = stream_movements_sync(spark, folder), copy_void_movements(spark, folder)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, copied.collect()))
    assert streamed.where("movement_id > 0").count() == streamed.count() > 0
