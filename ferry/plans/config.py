"""Transfer config: reading, validation and checks made before any copy.

The config and the column catalog are control tables with one row per copy or
declared column. Validation reads them on the driver; the schema comparisons
are joins over the catalog so they read like the data questions they answer.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.rows import BadCondition, condition_column
from ferry.spec import Catalog, type_name
from ferry.sources.tables import TableFolder

CONFIG_DDL = ("source STRING, target STRING, pkey STRING, priority DECIMAL(10,2), parts INT, "
              "trunc BOOLEAN, condition STRING, batchsize INT")


@dataclass(frozen=True)
class ConfigRow:
    source: str
    target: str
    pkey: str | None
    priority: Decimal
    parts: int
    trunc: bool
    condition: str | None
    batchsize: int | None

    @property
    def mode(self) -> str:
        return "replace" if self.trunc else "append"


def read_config(config: DataFrame) -> list[ConfigRow]:
    """Config rows, repeated rows once (control metadata, one row per copy)."""
    rows = config.select("source", "target", "pkey", "priority", "parts", "trunc",
                         "condition", "batchsize").distinct().collect()
    out = [ConfigRow(r["source"], r["target"], r["pkey"],
                     Decimal(r["priority"]) if r["priority"] is not None else Decimal(1),
                     r["parts"], bool(r["trunc"]) if r["trunc"] is not None else True,
                     r["condition"], r["batchsize"]) for r in rows]
    return sorted(out, key=lambda r: (r.source, r.target))


def config_problems(spark: SparkSession, rows: list[ConfigRow], catalog: Catalog,
                    resolve=None) -> list[tuple[ConfigRow, str]]:
    """(row, problem) for every config problem; valid rows give nothing.

    Tables are known when the catalog declares them; ``resolve`` may name
    more (for example stored tables), returning their TableDecl or None.
    """
    def lookup(name):
        decl = catalog.get(name)
        return decl if decl is not None or resolve is None else resolve(name)

    out: list[tuple[ConfigRow, str]] = []
    targets: dict[str, int] = {}
    for r in rows:
        targets[r.target.lower()] = targets.get(r.target.lower(), 0) + 1
    for r in rows:
        src = lookup(r.source)
        if src is None:
            out.append((r, "unknown_source"))
        if lookup(r.target) is None:
            out.append((r, "unknown_target"))
        if src is not None and r.pkey is not None and src.column(r.pkey) is None:
            out.append((r, "unknown_key"))
        if r.parts is None or r.parts < 1:
            out.append((r, "parts_below_1"))
        if r.batchsize is not None and r.batchsize < 1:
            out.append((r, "batch_below_1"))
        if r.pkey is None and r.parts is not None and r.parts > 1:
            out.append((r, "keyless_parts"))
        if r.pkey is None and r.batchsize is not None:
            out.append((r, "keyless_batches"))
        if targets[r.target.lower()] > 1:
            out.append((r, "shared_target"))
        if src is not None and r.condition is not None:
            probe = spark.createDataFrame([], src.schema)
            try:
                condition_column(probe, r.condition)
            except BadCondition:
                out.append((r, "bad_condition"))
    return out


def validate_config(spark: SparkSession, config: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """One row per (config row, problem) with a reason code; valid rows are absent."""
    catalog = Catalog.from_dataframe(column_catalog)
    found = config_problems(spark, read_config(config), catalog)
    return spark.createDataFrame([(r.source, r.target, p) for r, p in found],
                                 "source STRING, target STRING, problem STRING")


def derive_config(column_catalog: DataFrame, keyed_only: bool = False) -> DataFrame:
    """Config rows pairing ``src_X`` with ``dest_X``, keyed by the target's one key."""
    tables = column_catalog.groupBy("table_name").agg(
        F.count_if(F.col("is_key")).alias("keys"),
        F.max(F.when(F.col("is_key"), F.col("column_name"))).alias("key"))
    src = tables.where(F.col("table_name").startswith("src_")).select(
        F.col("table_name").alias("source"),
        F.substring(F.col("table_name"), 5, 1 << 30).alias("base"))
    dst = tables.where(F.col("table_name").startswith("dest_")).select(
        F.col("table_name").alias("target"),
        F.substring(F.col("table_name"), 6, 1 << 30).alias("base"),
        F.when(F.col("keys") == 1, F.col("key")).alias("pkey"))
    pairs = src.join(dst, "base")
    if keyed_only:
        pairs = pairs.where(F.col("pkey").isNotNull())
    return pairs.select(
        "source", "target", "pkey",
        F.lit(Decimal("1.00")).cast("decimal(10,2)").alias("priority"),
        F.lit(1).cast("int").alias("parts"), F.lit(True).alias("trunc"),
        F.lit(None).cast("string").alias("condition"), F.lit(None).cast("int").alias("batchsize"))


def _int_rank(t: Column) -> Column:
    u = F.upper(F.trim(t))
    return (F.when(u.isin("TINYINT", "BYTE"), 1).when(u.isin("SMALLINT", "SHORT"), 2)
            .when(u.isin("INT", "INTEGER"), 3).when(u.isin("BIGINT", "LONG"), 4))


def _dec(t: Column, part: int) -> Column:
    m = F.regexp_extract(F.upper(t), r"^DECIMAL\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)$", part)
    return F.when(m != "", m.cast("int"))


def is_template_comment(comment: Column) -> Column:
    """True when a comment holds %I or %s once literal %% pairs are removed."""
    return F.coalesce(F.regexp_replace(comment, "%%", "").rlike("%[Is]"), F.lit(False))


def schema_compatibility(config: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """What each target column needs from its source column before a copy."""
    cat = column_catalog.select(F.lower("table_name").alias("t"), "column_name", "data_type",
                                "comment", "char_max")
    pairs = (config.select("source", "target").distinct()
             .join(cat.select("t").distinct().withColumnRenamed("t", "s_t"),
                   F.lower("source") == F.col("s_t"))
             .join(cat.select("t").distinct().withColumnRenamed("t", "d_t"),
                   F.lower("target") == F.col("d_t")))
    s = cat.select(F.col("t").alias("s_t"), "column_name",
                   F.col("data_type").alias("source_type"), F.col("comment"))
    d = cat.select(F.col("t").alias("d_t"), "column_name",
                   F.col("data_type").alias("target_type"), F.col("char_max"))
    src_cols = pairs.join(s, "s_t").drop("s_t", "d_t")
    dst_cols = pairs.join(d, "d_t").drop("s_t", "d_t")
    # Columns pair up by exact name within a config pair: an equi-join on
    # (source, target, column_name), full so one-sided columns stay.
    rows = src_cols.join(dst_cols, ["source", "target", "column_name"], "full")
    st, tt = F.col("source_type"), F.col("target_type")
    int_narrow = _int_rank(tt) < _int_rank(st)
    dec_narrow = ((_dec(tt, 1) - F.coalesce(_dec(tt, 2), F.lit(0)))
                  < (_dec(st, 1) - F.coalesce(_dec(st, 2), F.lit(0)))) | \
        (F.coalesce(_dec(tt, 2), F.lit(0)) < F.coalesce(_dec(st, 2), F.lit(0)))
    narrowing = (F.coalesce(int_narrow, F.lit(False))
                 | (F.coalesce(dec_narrow, F.lit(False)) & _dec(tt, 1).isNotNull() & _dec(st, 1).isNotNull())
                 | F.col("char_max").isNotNull())
    status = (F.when(tt.isNull(), "dropped").when(st.isNull(), "missing")
              .when(is_template_comment(F.col("comment")), "template")
              .when((F.upper(tt) == "BOOLEAN") & (F.upper(st) == "STRING"), "boolean_text")
              .when(narrowing, "narrowing")
              .when(F.upper(F.regexp_replace(tt, r"\s", "")) == F.upper(F.regexp_replace(st, r"\s", "")), "same")
              .otherwise("cast"))
    return rows.select("source", "target", "column_name", "source_type", "target_type",
                       status.alias("status"))


def replace_guard(config: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """Referenced targets and whether their config asks to replace them."""
    refs = column_catalog.where(F.col("ref_table").isNotNull()).select(
        F.col("ref_table").alias("target"), "ref_column",
        F.col("table_name").alias("referenced_by"), "column_name")
    cfg = config.select(F.lower("target").alias("__t"),
                        F.when(F.col("trunc"), "replace").otherwise("append").alias("mode"))
    cfg = cfg.groupBy("__t").agg(F.min("mode").alias("mode"))
    out = refs.join(cfg, F.lower(refs["target"]) == cfg["__t"], "left")
    return out.select("target", "ref_column", "referenced_by", "column_name", "mode",
                      F.coalesce(F.col("mode") == "replace", F.lit(False)).alias("refused"))


def stored_columns(spark: SparkSession, folder: TableFolder, names: list[str]) -> DataFrame:
    """(table_name, column_name, actual_type) of stored tables, from file footers."""
    rows = []
    for name in names:
        stored = folder.resolve(name)
        if stored is None:
            continue
        for f in folder.read(name).schema.fields:
            rows.append((name, f.name, type_name(f.dataType)))
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, actual_type STRING")


def read_source_with_schema(spark: SparkSession, folder: TableFolder,
                            column_catalog: DataFrame) -> DataFrame:
    """Declared against stored columns of each source: missing, extra, type."""
    declared_tables = [r["table_name"] for r in column_catalog.select("table_name").distinct().collect()
                       if r["table_name"].startswith("src_")]
    stored = stored_columns(spark, folder, sorted(declared_tables))
    existing = stored.select("table_name").distinct()
    decl = (column_catalog.where(F.col("table_name").startswith("src_"))
            .join(existing, "table_name", "left_semi")
            .select("table_name", "column_name", F.col("data_type").alias("declared_type")))
    both = decl.join(stored, ["table_name", "column_name"], "full")
    norm_decl = F.upper(F.regexp_replace("declared_type", r"\s", ""))
    norm_decl = F.when(norm_decl == "TIMESTAMP", "TIMESTAMP_NTZ").when(norm_decl == "INTEGER", "INT") \
        .otherwise(norm_decl)
    norm_act = F.upper(F.regexp_replace("actual_type", r"\s", ""))
    issue = (F.when(F.col("actual_type").isNull(), "missing")
             .when(F.col("declared_type").isNull(), "extra")
             .when(norm_decl != norm_act, "type"))
    return (both.select("table_name", "column_name", issue.alias("issue"), "declared_type", "actual_type")
            .where(F.col("issue").isNotNull()))
