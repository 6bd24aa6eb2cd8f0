"""Config checks, derived copies and estimates, on small tables with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ferry.commands.loads import copy_matching_tables
from ferry.operators.ledger import LEDGER_SCHEMA, tune_batch_size
from ferry.operators.profiles import approx_distinct_keys
from ferry.plans.config import read_source_with_schema, validate_config
from ferry.sources.tables import TableFolder

CONFIG = ("source STRING, target STRING, pkey STRING, priority DECIMAL(10,2), parts INT, trunc BOOLEAN, "
          "condition STRING, batchsize INT")
COLUMNS = ("table_name STRING, column_name STRING, ordinal INT, data_type STRING, not_null BOOLEAN, is_key BOOLEAN, "
           "char_max INT, check_expr STRING, ref_table STRING, ref_column STRING, comment STRING")


def config(spark, *rows):
    """rows: (source, target, key, parts, condition, batchsize)"""
    return spark.createDataFrame([(s, t, k, Decimal(1), p, False, c, b) for s, t, k, p, c, b in rows], CONFIG)


def catalog(spark, *columns):
    """columns: (table, column, type, is_key, referenced table)"""
    return spark.createDataFrame([(t, c, i, d, False, key, None, None, ref, ref and "id", None)
                                  for i, (t, c, d, key, ref) in enumerate(columns, 1)], COLUMNS)


def test_every_config_problem_is_listed(spark):
    declared = catalog(spark, ("src", "id", "BIGINT", True, None), *((f"t{i}", "id", "BIGINT", True, None) for i in range(9)))
    rows = config(
        spark, ("SRC", "T0", "id", 4, "id > 3 OR id = 1", 10), ("gone", "t1", "id", 1, "nonsense(", None),
        ("src", "gone", None, 2, None, 5), ("src", "t2", "no", 0, None, 0), ("src", "t3", "id", 1, "id +", None),
        ("src", "t4", "id", 1, "id + 1", None), ("src", "t5", "id", 1, None, None), ("src", "T5", "id", 1, None, None))
    assert sorted(tuple(r) for r in validate_config(spark, rows, declared).collect()) == [
        ("gone", "t1", "unknown_source"), ("src", "T5", "shared_target"), ("src", "gone", "keyless_batches"),
        ("src", "gone", "keyless_parts"), ("src", "gone", "unknown_target"), ("src", "t2", "batch_below_1"),
        ("src", "t2", "parts_below_1"), ("src", "t2", "unknown_key"), ("src", "t3", "bad_condition"),
        ("src", "t4", "bad_condition"), ("src", "t5", "shared_target")]


def test_stored_columns_are_held_against_the_declared_ones(spark, folder):
    spark.createDataFrame([], "id INT, name STRING, added INT").write.parquet(f"{folder}/src_a.parquet")
    declared = catalog(spark, ("src_a", "id", "BIGINT", True, None), ("src_a", "name", "STRING", False, None),
                       ("src_a", "dropped", "DATE", False, None), ("src_none", "id", "BIGINT", True, None))
    found = {(r.column_name, r.issue) for r in read_source_with_schema(spark, TableFolder(spark, folder), declared).collect()}
    assert found == {("id", "type"), ("dropped", "missing"), ("added", "extra")}


def test_matching_tables_are_copied_but_referenced_targets_are_not(spark, folder):
    columns = [(f"{side}_{name}", "id", "BIGINT", side == "dest" and name != "log", None)
               for side in ("src", "dest") for name in ("parent", "child", "log")]
    columns += [("src_child", "parent", "BIGINT", False, None), ("dest_child", "parent", "BIGINT", False, "dest_parent")]
    catalog(spark, *columns).write.parquet(f"{folder}/column_catalog.parquet")
    spark.range(1, 4).write.parquet(f"{folder}/src_parent.parquet")
    spark.createDataFrame([(5, None), (8, None)], "id BIGINT, parent BIGINT").write.parquet(f"{folder}/src_child.parquet")
    spark.range(2).union(spark.range(2)).write.parquet(f"{folder}/src_log.parquet")
    got = {r.target: tuple(r)[2:] for r in copy_matching_tables(spark, folder).collect()}
    assert got == {"dest_parent": ("id", "failed", 0, None), "dest_child": ("id", "completed", 2, 8),
                   "dest_log": (None, "completed", 4, None)}


def test_distinct_keys_are_estimated_for_each_part(spark, folder):
    spark.range(1, 3001).union(spark.range(1, 3001)).write.parquet(f"{folder}/src.parquet")
    rows = approx_distinct_keys(TableFolder(spark, folder), config(spark, ("src", "t", "id", 3, "id % 3 <> 2", None))).collect()
    found = {r.part: (r["rows"], r.distinct_keys) for r in rows}
    assert {part: n for part, (n, _) in found.items()} == {0: 2000, 1: 2000, 2: 0}
    assert found[0][1] == pytest.approx(1000, rel=0.05) and found[1][1] == pytest.approx(1000, rel=0.05)
    assert found[2][1] == 0


def test_batch_size_follows_the_latest_stages(spark):
    at = dt.datetime(2024, 1, 1)

    def change(stage, seq, rows, seconds, state="running"):
        day = at + dt.timedelta(days=stage)
        return (stage, stage, "t", 0, seq, state, 0, rows, 100, seconds * 1_000_000, day, day, day)

    # 10 rows a second in the first stage and 40 in the second, which weighs twice as much: 30.
    ledger = spark.createDataFrame([change(1, 1, 0, 0), change(1, 2, 100, 10), change(1, 2, 100, 10), change(2, 1, 0, 0),
                                    change(2, 2, 40, 1), change(2, 3, 80, 2), change(2, 4, 80, 9, "completed")], LEDGER_SCHEMA)
    found = tune_batch_size(ledger, config(spark, ("s", "T", "id", 1, None, 500)), target_seconds=60).first()
    assert (found.current_batchsize, found.stages_measured, found.batches_measured) == (500, 2, 3)
    assert found.rows_per_second == pytest.approx(30) and found.suggested_batchsize == 1800
