"""Profiles of sources and targets that help plan and verify a load.

Each is a grouped aggregation or join over the data; only per-table or
per-part summaries come back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ferry.functions.identifiers import col
from ferry.operators.columns import CONV, LONG, conform, templates_of
from ferry.operators.rows import filter_condition, marks_column, part_of
from ferry.plans.config import read_config
from ferry.sources.tables import TableFolder
from ferry.spec import Catalog


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else empty


def keyed_rows(folder: TableFolder, config: DataFrame, append_only: bool = False):
    """Config rows with a key, at least one part and an existing source."""
    out = []
    for r in read_config(config):
        if r.pkey is None or r.parts is None or r.parts < 1 or not folder.exists(r.source):
            continue
        if append_only and r.trunc:
            continue
        out.append(r)
    return sorted(out, key=lambda r: r.target)


def key_profile(folder: TableFolder, config: DataFrame) -> DataFrame:
    """Rows, distinct/repeated/NULL/non-positive keys and key range per source key."""
    spark = folder.spark
    pairs = sorted({(r.source, r.pkey) for r in keyed_rows(folder, config)})
    frames = []
    for source, key in pairs:
        per_key = folder.read(source).groupBy(col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_key.agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count("k").cast("bigint").alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
            F.coalesce(F.sum(F.when(F.col("k") <= 0, F.col("n"))), F.lit(0)).cast("bigint").alias("non_positive"),
            F.min("k").cast("bigint").alias("min_key"), F.max("k").cast("bigint").alias("max_key"),
        ).select(F.lit(source).alias("source"), F.lit(key).alias("pkey"), "*"))
    empty = spark.createDataFrame([], "source STRING, pkey STRING, rows BIGINT, distinct_keys BIGINT, "
                                      "null_keys BIGINT, repeated_keys BIGINT, non_positive BIGINT, "
                                      "min_key BIGINT, max_key BIGINT")
    return _union(frames, empty)


def _all_parts(spark: SparkSession, target: str, parts: int) -> DataFrame:
    return spark.range(parts).select(F.lit(target).alias("target"), F.col("id").cast("int").alias("part"))


def part_skew(folder: TableFolder, config: DataFrame) -> DataFrame:
    """Qualifying rows per key-modulo part and each part's share of its target."""
    spark = folder.spark
    frames = []
    for r in keyed_rows(folder, config):
        q = filter_condition(folder.read(r.source), r.condition)
        counts = q.groupBy(part_of(r.pkey, r.parts).alias("part")).agg(F.count(F.lit(1)).alias("rows"))
        parts = _all_parts(spark, r.target, r.parts).join(counts, "part", "left")
        frames.append(parts.select("target", "part", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    empty = spark.createDataFrame([], "target STRING, part INT, rows BIGINT")
    out = _union(frames, empty)
    total = out.groupBy("target").agg(F.sum("rows").alias("__all"))
    return (out.join(total, "target")
            .select("target", "part", "rows",
                    F.when(F.col("__all") > 0, F.col("rows") / F.col("__all")).cast("double").alias("share")))


def approx_distinct_keys(folder: TableFolder, config: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct keys per part (relative error ``rsd``)."""
    spark = folder.spark
    frames = []
    for r in keyed_rows(folder, config):
        q = filter_condition(folder.read(r.source), r.condition)
        agg = q.groupBy(part_of(r.pkey, r.parts).alias("part")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(col(r.pkey), rsd).alias("d"))
        parts = _all_parts(spark, r.target, r.parts).join(agg, "part", "left")
        frames.append(parts.select("target", "part", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                                   F.coalesce("d", F.lit(0)).cast("double").alias("distinct_keys")))
    return _union(frames, spark.createDataFrame(
        [], "target STRING, part INT, rows BIGINT, distinct_keys DOUBLE"))


def duplicate_rows(folder: TableFolder, names: list[str]) -> DataFrame:
    """Exact repeats per table, NULL equal to NULL, grouped on every column."""
    frames = []
    for name in names:
        df = folder.read(name)
        groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(groups.agg(
            F.sum("__n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.count_if(F.col("__n") > 1).cast("bigint").alias("repeated_groups"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"), "repeated_groups"))
    return _union(frames, folder.spark.createDataFrame(
        [], "table_name STRING, rows BIGINT, distinct_rows BIGINT, extra_copies BIGINT, repeated_groups BIGINT"))


def ledger_marks(ledger: DataFrame, target: str) -> dict[int, int]:
    return {r["part"]: r["m"] for r in ledger.where(F.col("target") == target)
            .groupBy("part").agg(F.max("lastseq").alias("m")).collect()}


def watermark_lag(folder: TableFolder, config: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per append target and part: mark, largest qualifying source key, rows above."""
    spark = folder.spark
    frames = []
    for r in keyed_rows(folder, config, append_only=True):
        got = ledger_marks(ledger, r.target)
        marks = {p: int(got.get(p) or 0) for p in range(r.parts)}
        q = filter_condition(folder.read(r.source), r.condition).where(col(r.pkey).isNotNull())
        q = q.withColumn("part", part_of(r.pkey, r.parts))
        mark = marks_column(marks, r.parts)
        agg = q.groupBy("part").agg(F.max(col(r.pkey)).cast("bigint").alias("source_max"),
                                    F.count_if(col(r.pkey) > mark).cast("bigint").alias("pending"))
        base = spark.createDataFrame([(r.target, p, m) for p, m in marks.items()],
                                     "target STRING, part INT, mark BIGINT")
        frames.append(base.join(agg, "part", "left").select(
            "target", "part", "mark", "source_max", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")))
    return _union(frames, spark.createDataFrame(
        [], "target STRING, part INT, mark BIGINT, source_max BIGINT, pending BIGINT"))


def late_key_rows(src: DataFrame, key: str, arrived: str, parts: int, ledger: DataFrame,
                  bucket: str = "day") -> DataFrame:
    """Rows whose key was already at or below their part's mark when they arrived.

    The mark in force at a time is the running maximum of the ledger's marks
    by ``recorded_at``. It becomes a step function per part; each step is cut
    into ``bucket``-sized pieces so source rows meet their step through an
    equi-join on (part, bucket) plus a range filter: no broadcast of a table
    that grows, no join of every row with every step.
    """
    marks = ledger.select("part", "recorded_at", "lastseq")
    upto = Window.partitionBy("part").orderBy("recorded_at").rangeBetween(Window.unboundedPreceding, 0)
    steps = (marks.groupBy("part", "recorded_at").agg(F.max("lastseq").alias("m"))
             .withColumn("mark", F.max("m").over(upto))
             .withColumn("until", F.lead("recorded_at").over(Window.partitionBy("part").orderBy("recorded_at"))))
    # The last step lasts until the latest arrival; one scalar aggregate.
    latest = src.agg(F.max(col(arrived))).collect()[0][0]
    if latest is None:
        return src.limit(0).select(col(key), col(arrived), F.lit(0).alias("part"),
                                   F.lit(None).cast("bigint").alias("mark_at_arrival"))
    far = F.lit(latest).cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND")
    steps = steps.withColumn("until", F.coalesce("until", far))
    pieces = steps.where(F.col("recorded_at") <= F.lit(latest)).withColumn("b", F.explode(F.sequence(
        F.date_trunc(bucket, "recorded_at").cast("timestamp_ntz"),
        F.date_trunc(bucket, F.least(F.col("until"), far)).cast("timestamp_ntz"),
        F.expr(f"INTERVAL 1 {bucket.upper()}"))))
    rows = (src.where(col(key).isNotNull())
            .select(col(key).alias(key), col(arrived).alias(arrived), part_of(key, parts).alias("part"))
            .withColumn("b", F.date_trunc(bucket, col(arrived)).cast("timestamp_ntz")))
    hit = rows.join(pieces, ["part", "b"]).where(
        (F.col("recorded_at") <= col(arrived)) & (col(arrived) < F.col("until")))
    return (hit.where(col(key) <= F.col("mark"))
            .select(key, arrived, "part", F.col("mark").cast("bigint").alias("mark_at_arrival")))


def reconcile_keys(src: DataFrame, dst: DataFrame, key: str) -> DataFrame:
    """Keys on exactly one side, with the side they are on."""
    s = src.select(col(key).alias(key)).where(col(key).isNotNull()).distinct().withColumn("__s", F.lit(True))
    d = dst.select(col(key).alias(key)).where(col(key).isNotNull()).distinct().withColumn("__d", F.lit(True))
    both = s.join(d, key, "full")
    return both.where(F.col("__s").isNull() | F.col("__d").isNull()).select(
        key, F.when(F.col("__d").isNull(), "source_only").otherwise("target_only").alias("side"))


def reconcile_rows(spark: SparkSession, src: DataFrame, dst: DataFrame, target, source_decl,
                   key: str, version: str) -> DataFrame:
    """Keys in both tables whose latest converted source row differs from the target."""
    from ferry.operators.rows import latest_row_per_key
    latest = latest_row_per_key(src, key, version).drop("versions")
    conformed = conform(spark, latest, target, source_decl, allow_missing=True)
    other = [c.name for c in target.columns if c.name != key]
    right = dst.select(col(key).alias(key), *[col(c).alias("__t_" + c) for c in other])
    joined = conformed.join(right, key)
    cols = set(conformed.columns)
    diffs = []
    for c in other:
        differs = ~col(c).eqNullSafe(col("__t_" + c))
        for flag in (CONV + c, LONG + c):
            if flag in cols:
                differs = differs | col(flag)
        diffs.append(F.when(differs, F.lit(c)))
    names = F.array_sort(F.array_compact(F.array(*diffs)))
    return joined.select(key, names.alias("columns")).where(F.size("columns") > 0)


def verify_marks(dst: DataFrame, key: str, parts: int, marks: dict[int, int]) -> DataFrame:
    """Target rows per part against the ledger mark; rows above it were never recorded."""
    spark = dst.sparkSession
    tagged = dst.where(col(key).isNotNull()).withColumn("part", part_of(key, parts))
    mark = marks_column(marks, parts)
    agg = tagged.groupBy("part").agg(F.count(F.lit(1)).cast("bigint").alias("target_rows"),
                                     F.max(col(key)).cast("bigint").alias("target_max"),
                                     F.count_if(col(key) > F.coalesce(mark, F.lit(0))).cast("bigint").alias("unrecorded"))
    base = spark.createDataFrame([(p, int(marks.get(p) or 0)) for p in range(parts)], "part INT, mark BIGINT")
    out = base.join(agg, "part", "left").select(
        "part", "mark", F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"), "target_max",
        F.coalesce("unrecorded", F.lit(0)).cast("bigint").alias("unrecorded"))
    return out.withColumn("ok", F.col("unrecorded") == 0)


def conversion_errors(spark: SparkSession, folder: TableFolder, config: DataFrame,
                      catalog: Catalog) -> DataFrame:
    """Per (source, target, column) that needs converting: bad rows and bad texts."""
    from ferry.functions.booleans import boolean_text_invalid
    from ferry.functions.templates import lenient_select
    frames = []
    seen = set()
    for r in read_config(config):
        src_decl, dst_decl = catalog.get(r.source), catalog.get(r.target)
        if src_decl is None or dst_decl is None or not folder.exists(r.source):
            continue
        if (r.source, r.target) in seen:
            continue
        seen.add((r.source, r.target))
        df = folder.read(r.source)
        types = {f.name: f.dataType for f in df.schema.fields}
        templates = templates_of(df, src_decl)
        checks = []
        for c in dst_decl.columns:
            if c.name not in types:
                continue
            if c.name in templates:
                value = F.expr(templates[c.name]).try_cast(c.spark_type)
                checks.append((c.name, col(c.name).isNotNull() & value.isNull()))
            elif isinstance(c.spark_type, T.BooleanType) and isinstance(types[c.name], T.StringType):
                checks.append((c.name, boolean_text_invalid(col(c.name))))
        if not checks:
            continue
        # Only offending values go on, each distinct text once.
        judged = lenient_select(df, *[F.when(bad, col(name).cast("string")).alias(name) for name, bad in checks])
        texts = judged.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("name"), col(name).alias("text")) for name, _ in checks])).alias("b"))
        distinct = texts.where("b.text IS NOT NULL").groupBy("b.name", "b.text").count()
        counted = distinct.agg(*[a for name, _ in checks for a in (
            F.coalesce(F.sum(F.when(F.col("name") == name, F.col("count"))), F.lit(0)).cast("bigint")
            .alias(f"n:{name}"),
            F.array_sort(F.collect_list(F.when(F.col("name") == name, F.col("text")))).alias(f"v:{name}"))])
        pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), col(f"n:{name}").alias("bad_rows"),
                                   col(f"v:{name}").alias("bad_values")) for name, _ in checks])
        frames.append(counted.select(F.lit(r.source).alias("source"), F.lit(r.target).alias("target"),
                                     F.inline(pairs)))
    return _union(frames, spark.createDataFrame(
        [], "source STRING, target STRING, column_name STRING, bad_rows BIGINT, bad_values ARRAY<STRING>"))
