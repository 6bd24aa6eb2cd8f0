"""Physical plans: the mark reaches the Parquet scan, copies stay free of Python UDFs."""

from ferry.commands.context import Tables
from ferry.operators.columns import conform
from ferry.operators.rows import filter_after_key, filter_condition


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_is_pushed_to_the_scan(spark, sf001):
    t = Tables(spark, sf001)
    rows = filter_after_key(t.read("src_movements"), "movement_id", {0: 100, 1: 150}, 2)
    text = plan_text(rows)
    assert "PushedFilters" in text and "GreaterThan(movement_id,100)" in text


def test_conversion_is_jvm_side_and_prunes_columns(spark, sf001):
    t = Tables(spark, sf001)
    src = filter_condition(t.read("src_movements"), "lower(trim(status)) = 'void' OR amount < 0")
    out = conform(spark, src, t.catalog.get("dest_movements_void"), t.catalog.get("src_movements"))
    text = plan_text(out)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "memo" not in text.split("ReadSchema")[1].split("\n")[0]
