"""How constraint checks run when very many rows share one value."""

from pyspark.sql import functions as F

from ferry.operators import checks
from ferry.operators.checks import check_key, violation_flags
from ferry.spec import ColumnDecl, TableDecl


def test_rows_of_a_very_common_parent_are_split(spark):
    target = TableDecl("sales", (ColumnDecl("shop", "BIGINT", 1, ref_table="shops", ref_column="shop"),
                                 ColumnDecl("note", "STRING", 2)))
    # Nine of ten sales belong to shop 1; shop 7 does not exist.
    sales = spark.range(200_000).select(
        F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id") % 8).cast("bigint").alias("shop"),
        F.sha2(F.col("id").cast("string"), 256).alias("note")).repartition(8)
    shops = spark.range(7).toDF("shop")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        flagged = violation_flags(sales, target, None, None, {"shop": shops})
        # The notes are read too, so that whole rows take part in the join.
        rows = flagged.groupBy("reference:shop").agg(F.count("*").alias("n"), F.max("note"))
        found = {r[0]: r.n for r in rows.collect()}
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert found == {False: 200_000}
    assert "skew=true" in plan


def test_keys_are_grouped_without_a_join(spark):
    new = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (4,), (None,), (None,)], "id INT")
    held = spark.createDataFrame([(3,), (4,), (4,), (9,), (None,)], "code BIGINT")
    found = check_key(new, "id", held, "code")
    assert found.dtypes == [("id", "int"), ("reason", "string"), ("occurrences", "bigint")]
    assert {tuple(r) for r in found.collect()} == {
        (None, "null", 2), (2, "repeated", 2), (3, "existing", 1), (4, "repeated", 2), (4, "existing", 2)}
    assert found.count() == 5
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in check_key(new, "id").collect()} == {(None, "null", 2), (2, "repeated", 2), (4, "repeated", 2)}


def test_more_keys_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(checks, "KEYS_A_TASK", 10)
    found = check_key(spark.range(95).union(spark.range(5)), "id", spark.range(90, 120))
    assert found.rdd.getNumPartitions() == 14
    assert {tuple(r) for r in found.collect()} == {(i, "repeated", 2) for i in range(5)} | {
        (i, "existing", 1) for i in range(90, 95)}
