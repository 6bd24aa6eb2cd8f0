"""Loads that judge rows one by one or write into existing tables: appends in place, refreshes, migrations."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from ferry.loads import warehouse
from ferry.loads.catalog import CatalogTarget
from ferry.loads.refresh import refresh_target
from ferry.loads.transfer import StageFailed
from ferry.operators.recovery import quarantine_summary, recover_jobs, warehouse_loads
from tests.test_transfer import decl, outcomes, row, setup

OLD = decl("old", ("id", "BIGINT"), ("size", "INT"))
NEW = decl("new", ("id", "BIGINT", {"key": True}), ("size", "TINYINT", {"check": "size >= 0"}))


def numbers(spark, *ids, size=1):
    return spark.createDataFrame([(i, size) for i in ids], "id BIGINT, size INT")


@pytest.fixture()
def table(spark, folder):
    """An existing catalog table with one row."""
    database = f"made_up_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}/db'")
    spark.createDataFrame([(1, 7)], NEW.schema).write.saveAsTable(f"{database}.new")
    yield f"{database}.new"
    spark.sql(f"DROP DATABASE {database} CASCADE")


@pytest.mark.parametrize("batch", [None, 3])
def test_append_in_place_after_a_crash_adds_each_row_once(spark, folder, table, batch, monkeypatch):
    tr = setup(spark, folder, {"old": numbers(spark, *range(2, 12))}, [OLD, NEW])
    tr.warehouse.attach_table("new", table, "id")
    append = CatalogTarget.append

    def crash(self, rows):
        append(self, rows.where("id % 2 = 0"))  # only some files of the batch arrive
        raise OSError("lost")

    config = [row("old", "new", "id", trunc=False, batch=batch)]
    stage, _ = tr.plan_stage(config)
    monkeypatch.setattr(CatalogTarget, "append", crash)
    with pytest.raises(StageFailed, match="lost"):
        tr.run_jobs(stage)
    monkeypatch.setattr(CatalogTarget, "append", append)
    tr.resume_stage(stage)
    assert sorted(r.id for r in spark.table(table).collect()) == list(range(1, 12))
    assert (outcomes(tr, stage)["new", 0]["rows"], outcomes(tr, stage)["new", 0]["lastseq"]) == (10, 11)
    tr.resume_stage(stage)
    tr.run_stage(config)
    assert spark.table(table).count() == 11


def test_a_catalog_table_is_not_replaced(spark, folder, table):
    tr = setup(spark, folder, {"old": numbers(spark, 5)}, [OLD, NEW])
    tr.warehouse.attach_table("new", table, "id")
    with pytest.raises(StageFailed, match="only append"):
        tr.run_stage([row("old", "new", "id")])
    assert spark.table(table).count() == 1


def test_failed_refresh_leaves_the_target_whole(spark, folder, monkeypatch):
    tr = setup(spark, folder, {"old": numbers(spark, 1, 2), "later": numbers(spark, 2, 3, size=4)}, [OLD, NEW])
    first = row("old", "new", "id", trunc=False)
    tr.run_stage([first])
    write = tr.warehouse.write_loads

    def crash(name, rows, *rest):
        broken = F.when(F.col("id") == 3, F.raise_error(F.lit("lost"))).otherwise(F.col("size")).cast("tinyint")
        write(name, rows.withColumn("size", broken) if name == "new" else rows, *rest)

    monkeypatch.setattr(tr.warehouse, "write_loads", crash)
    with pytest.raises(Exception, match="lost"):
        refresh_target(tr, replace(first, source="later"))
    assert sorted(map(tuple, tr.warehouse.read_target("new", NEW).collect())) == [(1, 1), (2, 1)]


def test_inventory_of_loads_shows_what_a_crash_left(spark, folder):
    tr = setup(spark, folder, {"old": numbers(spark, *range(1, 11))}, [OLD, NEW])
    stage, _ = tr.plan_stage([row("old", "new", "id", trunc=False, batch=4)])
    tr.run_jobs(stage)

    def report():
        tr.warehouse.reload_ledger()
        return sorted((r.seq, r.loaded_rows, r.recorded_rows, r.status) for r in warehouse_loads(
            tr.warehouse.load_files(), tr.warehouse.ledger()).collect())

    assert report() == [(3, 4, 4, "ok"), (4, 4, 4, "ok"), (5, 2, 2, "ok")]
    job = tr.stage_jobs(stage)[0]
    tr.warehouse.write_load("new", numbers(spark, 77), f"{stage}-{job}-4", replace=False)  # written, never recorded
    tr.warehouse.write_load("new", numbers(spark, 5, 6), f"{stage}-{job}-2", replace=False)  # two rows are gone
    assert report() == [(3, 4, 4, "ok"), (4, 2, 4, "differs"), (5, 2, 2, "ok"), (7, 1, None, "orphan")]
    found = recover_jobs(tr.warehouse.load_files(), tr.warehouse.ledger()).first()
    assert (found.seq, found.rows, found.lastseq, found.dropped_rows) == (3, 4, 4, 5)


def test_compacted_ledger_gives_the_same_report_and_misses_no_change(spark, folder, monkeypatch):
    tr = setup(spark, folder, {"old": numbers(spark, *range(1, 11))}, [OLD, NEW])
    config = [row("old", "new", "id", trunc=False, parts=2, batch=2)]
    first, _ = tr.plan_stage(config)
    tr.run_jobs(first)
    second, _ = tr.plan_stage(config)
    before = tr.warehouse.ledger().count()
    other, late = tr.worker(), tr.stage_jobs(second)[0]
    publish = warehouse.publish_text

    def meanwhile(session, path, text):
        if "snapshots" in path:  # another worker runs a job while the snapshot is written
            monkeypatch.setattr(warehouse, "publish_text", publish)
            other.copy_job(late)
        publish(session, path, text)

    monkeypatch.setattr(warehouse, "publish_text", meanwhile)
    reports = [tr.progress(s).drop("elapsed", "rate", "eti", "eta").collect() for s in (first,)]
    tr.warehouse.compact_ledger()
    assert [tr.progress(s).drop("elapsed", "rate", "eti", "eta").collect() for s in (first,)] == reports
    assert tr.warehouse.ledger().count() < before
    assert outcomes(tr, second)["new", 0]["state"] == "completed"
    tr.resume_stage(second)
    tr.warehouse.compact_ledger()
    assert tr.warehouse.ledger().count() == 4
    tr.resume_stage(second)
    assert {o["state"] for o in outcomes(tr, second).values()} == {"completed"}
