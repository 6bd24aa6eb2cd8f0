"""Copy jobs on small tables each test builds: parts, filters, batches, resume, refusals."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from ferry.loads.transfer import CopyFailed, StageFailed, Transfer, UnknownJob
from ferry.loads.warehouse import Warehouse
from ferry.plans.config import ConfigRow
from ferry.sources.fs import list_names
from ferry.sources.jdbc import ForeignTables
from ferry.sources.tables import CatalogTables, TableFolder, UnknownTable
from ferry.spec import Catalog, ColumnDecl, TableDecl


def decl(name, *cols):
    """cols: (name, type, flags) with flags a set of 'nn', 'key' or a dict of extras."""
    out = []
    for i, c in enumerate(cols, start=1):
        extra = c[2] if len(c) > 2 else {}
        out.append(ColumnDecl(c[0], c[1], i, not_null=extra.get("nn", False), is_key=extra.get("key", False),
                              char_max=extra.get("char_max"), check_expr=extra.get("check"),
                              ref_table=extra.get("ref_table"), ref_column=extra.get("ref_column"),
                              comment=extra.get("comment")))
    return TableDecl(name, tuple(out))


def row(source, target, key=None, priority=1, parts=1, trunc=True, condition=None, batch=None):
    return ConfigRow(source, target, key, Decimal(priority), parts, trunc, condition, batch)


def setup(spark, folder, tables, decls):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/src/{name}.parquet")
    catalog = Catalog({d.name: d for d in decls})
    return Transfer(spark, TableFolder(spark, f"{folder}/src"), Warehouse(spark, f"{folder}/wh"), catalog)


def outcomes(transfer, stage_id):
    return {(r["target"], r["part"]): r.asDict() for r in transfer.outcomes(stage_id).collect()}


def run(transfer, rows):
    stage_id, _ = transfer.plan_stage(rows)
    try:
        transfer.run_jobs(stage_id)
    except StageFailed:
        pass
    return stage_id


def test_condition_and_parts_select_the_open_orders(spark, folder):
    orders = spark.range(1, 61).select(
        F.col("id").alias("order_no"), F.when(F.col("id") % 4 == 0, "shipped").otherwise("open").alias("phase"))
    src = decl("src_orders", ("order_no", "BIGINT", {"key": True}), ("phase", "STRING"))
    dst = decl("dest_orders", ("order_no", "BIGINT", {"key": True}), ("phase", "STRING", {"check": "phase = 'open'"}))
    tr = setup(spark, folder, {"src_orders": orders}, [src, dst])
    stage = run(tr, [row("src_orders", "dest_orders", "order_no", parts=3, condition="phase = 'open'")])
    got = tr.warehouse.read_target("dest_orders", dst)
    assert sorted(r.order_no for r in got.collect()) == [n for n in range(1, 61) if n % 4]
    assert {p: o["rows"] for (_, p), o in outcomes(tr, stage).items()} == {0: 15, 1: 15, 2: 15}


def test_refused_rows_fail_the_job_and_write_nothing(spark, folder):
    # One parcel is too heavy for the target's type, one has a label over four characters.
    parcels = spark.createDataFrame([(11, 400, "ab"), (12, 90, "cd"), (13, 90, "abcde")],
                                    "parcel BIGINT, kilos INT, label STRING")
    old = decl("old_parcels", ("parcel", "BIGINT"), ("kilos", "INT"), ("label", "STRING"))
    new = decl("parcels", ("label", "STRING", {"char_max": 4}), ("parcel", "BIGINT", {"key": True}),
               ("kilos", "TINYINT"))
    tr = setup(spark, folder, {"old_parcels": parcels}, [old, new])
    stage, _ = tr.plan_stage([row("old_parcels", "parcels", "parcel")])
    with pytest.raises(StageFailed, match="cast:kilos.*char_max:label|char_max:label.*cast:kilos"):
        tr.run_jobs(stage)
    out = outcomes(tr, stage)[("parcels", 0)]
    assert (out["state"], out["rows"], out["total"]) == ("failed", 0, 3)
    assert not tr.warehouse.has_target("parcels")


def test_condition_on_an_unknown_column_gives_no_job(spark, folder):
    src = spark.createDataFrame([(4, "blue")], "sku INT, colour STRING")
    tr = setup(spark, folder, {"items": src}, [decl("items", ("sku", "INT")), decl("stock", ("sku", "INT"))])
    stage = run(tr, [row("items", "stock", None, condition="weight > 3")])
    assert outcomes(tr, stage) == {}
    assert not tr.warehouse.has_target("stock")


def test_template_conversion_and_column_order(spark, folder):
    src = spark.createDataFrame([(8, "12/31/25", "7 kg")], "sku INT, made STRING, weight STRING")
    items = decl("items", ("sku", "INT", {"key": True}), ("made", "STRING", {"comment": "to_date(%I, 'MM/dd/yy')"}),
                 ("weight", "STRING", {"comment": "CAST(split_part(%I, ' ', 1) AS INT)"}))
    stock = decl("stock", ("weight", "INT"), ("sku", "INT", {"key": True}), ("made", "DATE"))
    tr = setup(spark, folder, {"items": src}, [items, stock])
    run(tr, [row("items", "stock")])
    assert [tuple(r) for r in tr.warehouse.read_target("stock", stock).collect()] == [(7, 8, dt.date(2025, 12, 31))]


def test_value_that_a_template_cannot_parse_fails_its_part_alone(spark, folder):
    src = spark.createDataFrame([(1, "5"), (2, "many"), (3, "7")], "sku INT, pieces STRING")
    items = decl("items", ("sku", "INT", {"key": True}), ("pieces", "STRING", {"comment": "CAST(%I AS INT)"}))
    stock = decl("stock", ("sku", "INT", {"key": True}), ("pieces", "INT"))
    tr = setup(spark, folder, {"items": src}, [items, stock])
    stage = run(tr, [row("items", "stock", "sku", parts=2)])
    out = outcomes(tr, stage)
    assert (out[("stock", 0)]["state"], out[("stock", 1)]["state"]) == ("failed", "completed")
    assert sorted(tuple(r) for r in tr.warehouse.read_target("stock", stock).collect()) == [(1, 5), (3, 7)]


def test_failed_write_of_a_replace_keeps_the_earlier_rows(spark, folder):
    wh = Warehouse(spark, f"{folder}/wh")
    wh.write_load("stock", spark.range(5), "old", replace=True)
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="lost"):
        wh.write_load("stock", broken, "new", replace=True)
    assert wh.read_target("stock", spark.range(1).schema).count() == 5


@pytest.mark.parametrize("batch", [None, 2])
def test_failed_part_beside_an_empty_one_keeps_the_target(spark, folder, batch):
    src = spark.createDataFrame([(2, None), (4, None)], "sku INT, colour STRING")
    stock = decl("stock", ("sku", "INT", {"key": True}), ("colour", "STRING", {"nn": True}))
    tr = setup(spark, folder, {"items": src}, [decl("items", ("sku", "INT"), ("colour", "STRING")), stock])
    tr.warehouse.import_table("stock", spark.createDataFrame([(9, "red")], "sku INT, colour STRING"), stock)
    run(tr, [row("items", "stock", "sku", parts=2, batch=batch)])
    assert [tuple(r) for r in tr.warehouse.read_target("stock", stock).collect()] == [(9, "red")]


def test_parts_batches_and_resume_after_growth(spark, folder):
    # Tickets 3, 6, 9, ... with the day they were sold; in three parts, all fall to part 0 of 3.
    sold = lambda low, high: spark.range(low, high, 3).select(
        F.col("id").alias("ticket"), F.date_add(F.lit(dt.date(2025, 3, 1)), (F.col("id") % 30).cast("int")).alias("day"))
    old = decl("old_tickets", ("ticket", "BIGINT"), ("day", "DATE"))
    new = decl("tickets", ("day", "DATE", {"nn": True}), ("ticket", "BIGINT", {"key": True}))
    tr = setup(spark, folder, {"old_tickets": sold(3, 100)}, [old, new])
    stage = run(tr, [row("old_tickets", "tickets", "ticket", parts=3, trunc=False, batch=14)])
    marks = tr.warehouse.ledger().where("batch >= 1 AND state = 'running'").select("part", "lastseq").distinct()
    assert sorted(tuple(r) for r in marks.collect()) == [(0, 42), (0, 84), (0, 99)]
    # More tickets arrive; the same stage goes on from its marks.
    sold(102, 151).write.mode("append").parquet(f"{folder}/src/old_tickets.parquet")
    again = Transfer(spark, TableFolder(spark, f"{folder}/src"), Warehouse(spark, f"{folder}/wh"), tr.catalog)
    again.copy_jobs(again.stage_jobs(stage))
    assert {p: (o["rows"], o["lastseq"]) for (_, p), o in outcomes(again, stage).items()} == {
        0: (50, 150), 1: (0, 0), 2: (0, 0)}
    got = again.warehouse.read_target("tickets", new)
    assert sorted(r.ticket for r in got.collect()) == list(range(3, 151, 3))


def test_reserved_and_mixed_case_names(spark, folder):
    src = spark.createDataFrame([(3, "x", 9)], "`order` INT, `Group By` STRING, `select` INT")
    old = decl("Old Shelf", ("order", "INT", {"key": True}), ("Group By", "STRING"), ("select", "INT"))
    new = decl("NewShelf", ("select", "INT", {"check": "`select` < 10"}), ("Group By", "STRING"), ("order", "INT", {"key": True}))
    tr = setup(spark, folder, {"Old Shelf": src}, [old, new])
    run(tr, [row("Old Shelf", "NewShelf", "order")])
    assert [tuple(r) for r in tr.warehouse.read_target("NewShelf", new).collect()] == [(9, "x", 3)]


def test_replace_happens_once_per_stage(spark, folder):
    seats = spark.createDataFrame([(21, "left"), (22, "right"), (24, "left")], "seat BIGINT, side STRING")
    old, new = (decl(n, ("seat", "BIGINT", {"key": True}), ("side", "STRING")) for n in ("old_seats", "seats"))
    tr = setup(spark, folder, {"old_seats": seats}, [old, new])
    tr.warehouse.import_table("seats", spark.createDataFrame([(1, "gone")], seats.schema), new)
    stage = run(tr, [row("old_seats", "seats", "seat", parts=2)])
    # The jobs run again one by one: nothing is left to copy, and no part wipes the other's rows.
    for job in tr.stage_jobs(stage):
        tr.copy_job(job)
    assert {p: o["rows"] for (_, p), o in outcomes(tr, stage).items()} == {0: 2, 1: 1}
    assert sorted(r.seat for r in tr.warehouse.read_target("seats", new).collect()) == [21, 22, 24]


def test_referenced_target_is_not_replaced(spark, folder):
    shelves = decl("shelves", ("shelf_no", "INT", {"key": True}))
    stock = decl("stock", ("sku", "INT", {"key": True}), ("shelf_no", "INT", {"ref_table": "shelves", "ref_column": "shelf_no"}))
    tr = setup(spark, folder, {"old_shelves": spark.createDataFrame([(7,), (8,)], "shelf_no INT")},
               [shelves, stock, decl("old_shelves", ("shelf_no", "INT"))])
    stage = run(tr, [row("old_shelves", "shelves", "shelf_no")])
    assert outcomes(tr, stage)[("shelves", 0)]["state"] == "failed"
    assert not tr.warehouse.has_target("shelves")


def test_priority_order_and_frozen_options(spark, folder):
    one = spark.createDataFrame([(1,)], "id INT")
    decls = [decl(n, ("id", "INT", {"key": True})) for n in ("s1", "s2", "t1", "t2")]
    tr = setup(spark, folder, {"s1": one, "s2": one}, decls)
    _, plan = tr.plan_stage([row("s1", "t1", "id", priority=2), row("s2", "t2", "id", priority=1, parts=2, trunc=False)])
    assert [(r.target, r.part) for r in plan.orderBy("run_order").collect()] == [("t2", 0), ("t2", 1), ("t1", 0)]
    _, plan2 = tr.plan_stage([row("s1", "t1", "id", priority=2), row("s2", "t2", "id", priority=1, trunc=False)])
    assert [(r.target, r.part) for r in plan2.orderBy("run_order").collect()] == [("t2", 0), ("t1", 0)]


def test_unknown_requests(spark, folder):
    one = spark.createDataFrame([(1, "a")], "id INT, name STRING")
    tr = setup(spark, folder, {"s": one}, [decl("s", ("id", "INT")), decl("t", ("id", "INT"))])
    with pytest.raises(UnknownTable):
        tr.plan_stage([], ["nowhere"])
    _, plan = tr.plan_stage([], ["t"])
    assert plan.count() == 0
    with pytest.raises(UnknownJob):
        tr.copy_job(987654)


@pytest.mark.parametrize("batch", [None, 7, 50])
def test_result_does_not_depend_on_parts_or_batch_size(spark, folder, batch):
    src = spark.range(-20, 200).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    src = src.unionByName(src.where(F.col("k") % 10 == 0))  # repeated keys stay together in a batch
    s = decl("s", ("k", "BIGINT"), ("v", "BIGINT"))
    t = decl("t", ("k", "BIGINT"), ("v", "BIGINT"))
    tr = setup(spark, folder, {"s": src}, [s, t])
    run(tr, [row("s", "t", "k", parts=3, trunc=False, condition="v <> 3", batch=batch)])
    got = sorted(tuple(r) for r in tr.warehouse.read_target("t", t).collect())
    want = sorted(tuple(r) for r in src.where("v <> 3 AND k > 0").collect())
    assert got == want


def test_failed_batch_then_resume_equals_clean_run(spark, folder):
    src = spark.range(1, 301).select(F.col("id").alias("id"), F.lit("x").alias("name"))
    s = decl("s", ("id", "BIGINT", {"key": True}), ("name", "STRING"))
    t = decl("t", ("id", "BIGINT", {"key": True}), ("name", "STRING"))
    tr = setup(spark, folder, {"s": src}, [s, t])

    class Flaky(Transfer):
        calls = 0

        def _commit(self, writing, rows, d, sd, group, bounds=None):
            Flaky.calls += 1
            if Flaky.calls == 2:
                raise CopyFailed("injected failure")
            return super()._commit(writing, rows, d, sd, group, bounds)

    flaky = Flaky(spark, tr.sources, tr.warehouse, tr.catalog)
    stage, _ = flaky.plan_stage([row("s", "t", "id", trunc=False, batch=100)])
    with pytest.raises(StageFailed):
        flaky.run_jobs(stage)
    assert outcomes(flaky, stage)[("t", 0)]["state"] == "failed"
    assert flaky.warehouse.read_target("t", t).count() == 100
    again = Transfer(spark, tr.sources, Warehouse(spark, tr.warehouse.root), tr.catalog)
    again.resume_stage(stage)
    o = outcomes(again, stage)[("t", 0)]
    assert (o["state"], o["rows"], o["lastseq"]) == ("completed", 300, 300)
    assert again.warehouse.read_target("t", t).count() == 300


def test_replayed_load_replaces_instead_of_adding(spark, folder):
    wh = Warehouse(spark, f"{folder}/wh")
    rows = spark.range(5).select(F.col("id"))
    wh.write_load("t", rows, "1-1-1", replace=False)
    wh.write_load("t", rows, "1-1-1", replace=False)
    wh.write_load("t", rows, "1-1-2", replace=False)
    assert wh.read_target("t", rows.schema).count() == 10
    wh.write_load("t", rows.limit(2), "2-1-1", replace=True)
    assert wh.read_target("t", rows.schema).count() == 2


@pytest.mark.parametrize("batch", [None, 4])
def test_key_already_in_target_fails_the_batch(spark, folder, batch):
    src = spark.range(1, 11).select(F.col("id").alias("id"))
    s = decl("s", ("id", "BIGINT", {"key": True}))
    t = decl("t", ("id", "BIGINT", {"key": True}))
    tr = setup(spark, folder, {"s": src}, [s, t])
    tr.warehouse.import_table("t", spark.createDataFrame([(6,)], "id BIGINT"), t)
    stage = run(tr, [row("s", "t", "id", trunc=False, batch=batch)])
    o = outcomes(tr, stage)[("t", 0)]
    assert o["state"] == "failed"
    # Batches below the clash commit; the batch holding key 6 writes nothing.
    assert o["rows"] == (0 if batch is None else 4)
    assert sorted(r.id for r in tr.warehouse.read_target("t", t).collect()) == (
        [6] if batch is None else [1, 2, 3, 4, 6])


def test_resume_refused_while_rows_sit_above_the_marks(spark, folder):
    src = spark.range(1, 21).select(F.col("id").alias("id"))
    s = decl("s", ("id", "BIGINT", {"key": True}))
    t = decl("t", ("id", "BIGINT", {"key": True}))
    tr = setup(spark, folder, {"s": src}, [s, t])
    stage, _ = tr.plan_stage([row("s", "t", "id", trunc=False, batch=5)])
    tr.copy_job(tr.stage_jobs(stage)[0])
    assert tr.verify_resume(stage) == {}
    # Rows land outside any recorded load, as an interrupted foreign writer would leave them.
    tr.warehouse.write_load("t", spark.createDataFrame([(99,)], "id BIGINT"), "elsewhere", replace=False)
    again = Transfer(spark, tr.sources, Warehouse(spark, tr.warehouse.root), tr.catalog)
    with pytest.raises(StageFailed):
        again.resume_stage(stage)
    # The finished job is left alone and nothing more lands.
    assert outcomes(again, stage)[("t", 0)]["state"] == "completed"
    assert again.warehouse.read_target("t", t).count() == 21


def test_batches_do_not_read_the_source_again(spark, folder):
    crates = spark.range(1, 401).select((F.lit(401) - F.col("id")).alias("crate"), (F.col("id") % 3).alias("bay"))
    old = decl("old_crates", ("crate", "BIGINT", {"key": True}), ("bay", "BIGINT"))
    new = decl("crates", ("crate", "BIGINT", {"key": True}), ("bay", "BIGINT"))
    tr = setup(spark, folder, {"old_crates": crates}, [old, new])
    read = []

    class Watched(Transfer):
        def _commit(self, writing, rows, *others):
            read.extend(rows.inputFiles())
            return super()._commit(writing, rows, *others)

    watched = Watched(spark, tr.sources, tr.warehouse, tr.catalog)
    run(watched, [row("old_crates", "crates", "crate", parts=2, trunc=False, batch=30)])
    assert read and not any("/src/" in path for path in read)
    assert sorted(r.crate for r in tr.warehouse.read_target("crates", new).collect()) == list(range(1, 401))
    assert list_names(spark, f"{folder}/wh/staged") == []


def test_two_writers_load_the_parts_of_one_replace(spark, folder):
    lamps = spark.range(1, 11).select(F.col("id").alias("lamp"))
    old, new = (decl(n, ("lamp", "BIGINT", {"key": True})) for n in ("old_lamps", "lamps"))
    tr = setup(spark, folder, {"old_lamps": lamps}, [old, new])
    stage, _ = tr.plan_stage([row("old_lamps", "lamps", "lamp", parts=2)])
    # Both know the ledger as it was before either of them loaded its part.
    other = Transfer(spark, tr.sources, Warehouse(spark, tr.warehouse.root), tr.catalog)
    first, second = other.stage_jobs(stage)
    tr.copy_job(first)
    other.copy_job(second)
    assert sorted(r.lamp for r in tr.warehouse.read_target("lamps", new).collect()) == list(range(1, 11))


def test_load_left_by_a_crash_is_replaced(spark, folder):
    old, new = (decl(n, ("lamp", "BIGINT", {"key": True})) for n in ("old_lamps", "lamps"))
    tr = setup(spark, folder, {"old_lamps": spark.range(1, 6).toDF("lamp")}, [old, new])
    stage, _ = tr.plan_stage([row("old_lamps", "lamps", "lamp", trunc=False)])
    job = tr.stage_jobs(stage)[0]
    tr.warehouse.write_load("lamps", spark.range(1, 4).toDF("lamp"), f"{stage}-{job}-1", replace=False)
    assert tr.copy_job(job).state == "completed"
    assert sorted(r.lamp for r in tr.warehouse.read_target("lamps", new).collect()) == [1, 2, 3, 4, 5]


def test_next_stage_finds_files_added_since(spark, folder):
    old, new = (decl(n, ("lamp", "BIGINT", {"key": True})) for n in ("old_lamps", "lamps"))
    tr = setup(spark, folder, {"old_lamps": spark.range(1, 6).toDF("lamp")}, [old, new])
    config = [row("old_lamps", "lamps", "lamp", trunc=False)]
    run(tr, config)
    spark.range(6, 9).toDF("lamp").write.mode("append").parquet(f"{folder}/src/old_lamps.parquet")
    run(tr, config)
    assert sorted(r.lamp for r in tr.warehouse.read_target("lamps", new).collect()) == list(range(1, 9))


def test_copy_from_a_catalog_table(spark, folder):
    spark.range(1, 6).toDF("lamp").createOrReplaceTempView("catalog_lamps")
    old, new = (decl(n, ("lamp", "BIGINT", {"key": True})) for n in ("catalog_lamps", "lamps"))
    tr = Transfer(spark, CatalogTables(spark), Warehouse(spark, f"{folder}/wh"), Catalog({d.name: d for d in (old, new)}))
    run(tr, [row("catalog_lamps", "lamps", "lamp", parts=2, condition="lamp <> 4")])
    assert sorted(r.lamp for r in tr.warehouse.read_target("lamps", new).collect()) == [1, 2, 3, 5]
    with pytest.raises(UnknownTable):
        CatalogTables(spark).read("no_lamps")


def test_readers_of_a_foreign_table_share_its_rows(spark):
    foreign = ForeignTables(spark, "jdbc:none:", {"lamps": "lamp", "notes": None}, parts=3)
    views = [c.replace('"lamp"', "lamp").replace("MOD(", "mod(") for c in foreign.predicates("lamps")]
    rows = spark.range(-9, 10).toDF("lamp").unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS lamp"))
    assert len(views) == 3 and sum(rows.where(v).count() for v in views) == rows.count()
    assert foreign.predicates("notes") == ["1=1"]
    assert foreign.exists("notes") and not foreign.exists("other")


def test_workers_that_start_together_share_one_replace(spark, folder):
    lamps = spark.range(1, 41).select(F.col("id").alias("lamp"))
    old, new = (decl(n, ("lamp", "BIGINT", {"key": True})) for n in ("old_lamps", "lamps"))
    tr = setup(spark, folder, {"old_lamps": lamps}, [old, new])
    tr.warehouse.import_table("lamps", spark.createDataFrame([(-5,)], new.schema), new)
    stage, _ = tr.plan_stage([row("old_lamps", "lamps", "lamp", parts=4)])
    ready = Barrier(4)

    def work(job):
        worker = tr.worker()
        commit = worker._commit
        worker._commit = lambda *a: ready.wait(60) is not None and commit(*a)  # all write their first batch at once
        worker.copy_job(job)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(work, tr.stage_jobs(stage)))
    tr.warehouse.reload_ledger()
    assert sorted(r.lamp for r in tr.warehouse.read_target("lamps", new).collect()) == list(range(1, 41))
    assert {p: (o["state"], o["rows"]) for (_, p), o in outcomes(tr, stage).items()} == {
        p: ("completed", 10) for p in range(4)}


@pytest.mark.parametrize("empty_first", [True, False])
def test_worker_without_rows_neither_empties_nor_keeps_a_target_alone(spark, folder, empty_first):
    # Part 1 has no rows. Part 0 breaks a check in one case, and is as empty as part 1 in the other.
    old, new = decl("old", ("n", "INT")), decl("new", ("n", "INT", {"check": "n > 100"}))
    tr = setup(spark, folder, {"old": spark.createDataFrame([(2,), (4,)], "n INT")}, [old, new])
    tr.warehouse.import_table("new", spark.createDataFrame([(500,)], "n INT"), new)
    for condition, left in [("n > 0", [500]), ("n > 9", [])]:
        stage, _ = tr.plan_stage([row("old", "new", "n", parts=2, condition=condition)])
        jobs = tr.stage_jobs(stage)
        for job in jobs[::-1] if empty_first else jobs:
            try:
                tr.worker().copy_job(job)
            except CopyFailed:
                assert condition == "n > 0"
        assert [r.n for r in tr.warehouse.read_target("new", new).collect()] == left


def test_targets_loaded_at_the_same_time_wait_for_those_they_refer_to(spark, folder):
    towns = decl("towns", ("town", "INT", {"key": True}))
    people = decl("people", ("person", "INT", {"key": True}), ("town", "INT", {"ref_table": "towns", "ref_column": "town"}))
    sources = {"src_towns": spark.range(5).selectExpr("CAST(id + 1 AS INT) AS town"),
               "src_people": spark.range(20).selectExpr("CAST(id + 1 AS INT) AS person", "CAST(id % 5 + 1 AS INT) AS town"),
               "src_notes": spark.range(9).selectExpr("CAST(id AS INT) AS note")}
    tr = setup(spark, folder, sources, [towns, people, decl("notes", ("note", "TINYINT"))])
    config = [row("src_towns", "towns", "town", trunc=False), row("src_people", "people", "person", 2, parts=2),
              row("src_notes", "notes", None, 3)]
    stage, _ = tr.plan_stage(config)
    tr.run_jobs(stage, workers=3)
    assert {k: (o["state"], o["rows"]) for k, o in outcomes(tr, stage).items()} == {
        ("towns", 0): ("completed", 5), ("people", 0): ("completed", 10), ("people", 1): ("completed", 10),
        ("notes", 0): ("completed", 9)}
    tr.resume_stage(stage)


def test_rows_from_before_the_stage_do_not_block_its_resume(spark, folder):
    old, new = decl("old", ("id", "BIGINT")), decl("t", ("id", "BIGINT", {"key": True}))
    tr = setup(spark, folder, {"old": spark.range(1, 8)}, [old, new])
    tr.warehouse.import_table("t", spark.createDataFrame([(50,)], "id BIGINT"), new)
    stage, _ = tr.plan_stage([row("old", "t", "id", trunc=False, batch=3)])
    commit, seen = tr._commit, []
    tr._commit = lambda *a: seen.append(1) or (commit(*a) if len(seen) == 1 else 1 / 0)
    with pytest.raises(StageFailed):
        tr.run_jobs(stage)
    tr._commit = commit
    tr.resume_stage(stage)
    assert outcomes(tr, stage)["t", 0]["rows"] == 7
    assert tr.warehouse.read_target("t", new).count() == 8


def test_part_count_changes_between_stages_skip_and_repeat_nothing(spark, folder):
    old, new = decl("old", ("id", "BIGINT")), decl("new", ("id", "BIGINT"))
    tr = setup(spark, folder, {"old": spark.range(1, 41).where("id % 4 <> 3 OR id < 8")}, [old, new])
    first = run(tr, [row("old", "new", "id", parts=4, trunc=False)])
    planned = outcomes(tr, first)
    everything = spark.range(1, 61).union(spark.range(50, 52))
    everything.write.mode("overwrite").parquet(f"{folder}/src/old.parquet")
    # Part 3 of 4 had reached key 7 only; the other parts had passed all of their keys up to 40.
    wanted = sorted([r.id for r in everything.collect()])
    for parts in (3, 4):
        again = Transfer(spark, tr.sources, Warehouse(spark, f"{folder}/wh"), tr.catalog)
        stage = run(again, [row("old", "new", "id", parts=parts, trunc=False)])
        held = [r.id for r in again.warehouse.read_target("new", new).collect()]
        assert sorted(held) == wanted
        assert {p: o["lastseq"] for (_, p), o in outcomes(again, stage).items()} == {
            p: max(i for i in wanted if i % parts == p) for p in range(parts)}
    assert outcomes(again, first) == planned


def test_stopped_stage_with_another_part_count_resumes(spark, folder, monkeypatch):
    old, new = decl("old", ("id", "BIGINT")), decl("new", ("id", "BIGINT"))
    tr = setup(spark, folder, {"old": spark.range(1, 41).where("id % 2 = 0")}, [old, new])
    run(tr, [row("old", "new", "id", parts=2, trunc=False)])
    spark.range(1, 61).write.mode("overwrite").parquet(f"{folder}/src/old.parquet")
    tr = Transfer(spark, tr.sources, tr.warehouse, tr.catalog)
    write, calls = Warehouse.write_loads, []

    def crash(self, *args):
        calls.append(1)
        if len(calls) > 1:
            raise OSError("lost")
        write(self, *args)

    monkeypatch.setattr(Warehouse, "write_loads", crash)
    stage = run(tr, [row("old", "new", "id", parts=3, trunc=False, batch=4)])
    assert {o["state"] for o in outcomes(tr, stage).values()} == {"failed"}
    monkeypatch.setattr(Warehouse, "write_loads", write)
    Transfer(spark, tr.sources, Warehouse(spark, f"{folder}/wh"), tr.catalog).resume_stage(stage)
    assert sorted(r.id for r in tr.warehouse.read_target("new", new).collect()) == list(range(1, 61))


def test_batches_are_checked_together_and_committed_one_by_one(spark, folder, monkeypatch):
    old = decl("old", ("id", "BIGINT", {"key": True}), ("kg", "BIGINT"))
    new = decl("new", ("id", "BIGINT", {"key": True}), ("kg", "BIGINT", {"check": "kg > 0"}))
    # One odd id, in the third batch of its part, breaks the check.
    src = spark.range(1, 61).select("id", F.when(F.col("id") == 37, -1).otherwise(5).alias("kg"))
    tr = setup(spark, folder, {"old": src}, [old, new])
    checks, check = [], Transfer._violations
    monkeypatch.setattr(Transfer, "_violations", lambda self, *a: checks.append(1) or check(self, *a))
    stage = run(tr, [row("old", "new", "id", parts=2, trunc=False, condition="id % 2 = 0", batch=4)])
    assert len(checks) == 1
    batches = tr.warehouse.ledger().where(f"stage_id = {stage} AND batch > 0 AND part = 0 AND state = 'running'")
    assert sorted((r.batch, r.rows, r.lastseq) for r in batches.collect()) == [
        (b, min(4 * b, 30), min(8 * b, 60)) for b in range(1, 9)]
    stage = run(tr, [row("old", "new", "id", parts=2, trunc=False, condition="id % 2 = 1", batch=8)])
    assert outcomes(tr, stage)["new", 1]["state"] == "failed"
    assert outcomes(tr, stage)["new", 1]["lastseq"] == 31
    held = tr.warehouse.read_target("new", new).where("id % 2 = 1")
    assert sorted(r.id for r in held.collect()) == list(range(1, 32, 2))
