"""Target constraints that Parquet does not enforce: NOT NULL, CHECK, key, references.

Each ``check_*`` returns the violating rows or keys; no rows means the check
passes. :func:`violation_counts` evaluates every declared constraint of a
target in one Spark job, which is what a copy runs before it writes a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.identifiers import col
from ferry.operators.columns import CONV, LONG
from ferry.spec import TableDecl


KEYS_A_TASK = 500_000  # takes less than 200 MB to group


def check_not_null(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, required column that is NULL in it).

    Output: the ``keep`` columns and ``column_name``. Empty text is not NULL.
    """
    if not columns:
        return df.select(*[col(k) for k in keep]).limit(0).withColumn("column_name", F.lit(None).cast("string"))
    hits = F.array_compact(F.array(*[F.when(col(c).isNull(), F.lit(c)) for c in columns]))
    narrowed = df.where(F.size(hits) > 0) if len(columns) > 1 else df.where(col(columns[0]).isNull())
    return narrowed.select(*[col(k) for k in keep], F.explode(hits).alias("column_name"))


def predicate_false(expr: str) -> Column:
    """True where a CHECK predicate is false; NULL results pass."""
    return ~F.coalesce(F.expr(f"({expr})"), F.lit(True))


def check_predicate(df: DataFrame, expr: str) -> DataFrame:
    """Rows for which the CHECK predicate is false."""
    return df.where(predicate_false(expr))


def check_key(new_rows: DataFrame, key: str, existing: DataFrame | None = None,
              existing_key: str | None = None) -> DataFrame:
    """Key values that would break a primary key, with a reason each.

    reason is ``null`` (NULL key), ``repeated`` (two or more new rows share it)
    or ``existing`` (already in the target); ``occurrences`` counts new rows.
    New and existing keys are grouped together, so no task holds or sorts one side for a join. Both
    are counted first: keys take little room in a shuffle but much in a task, so the number of tasks
    follows the number of rows. A hot key is counted in pieces, by where its rows came from.
    """
    kind = new_rows.select(col(key)).schema[0].dataType
    keys = new_rows.select(col(key).alias(key), F.lit(1).alias("__new"), F.lit(None).cast("int").alias("__held"))
    if existing is not None:
        held = existing.select(col(existing_key or key).alias(key), F.lit(None).cast("int"), F.lit(1))
        keys = keys.union(held.where(col(key).isNotNull()))
    tasks = 1 + (new_rows.count() + (0 if existing is None else existing.count())) // KEYS_A_TASK
    pieces = (keys.withColumn("__from", F.spark_partition_id()).repartition(tasks, col(key), "__from")
              .groupBy(col(key), "__from").agg(F.count("__new").alias("occurrences"), F.max("__held").alias("__held")))
    counts = pieces.repartition(tasks, col(key)).groupBy(col(key)).agg(
        F.sum("occurrences").alias("occurrences"), F.max("__held").alias("__held"))
    present, many = col(key).isNotNull(), F.col("occurrences") > 1
    reasons = F.array_compact(F.array(
        F.when(~present, "null"), F.when(present & many, "repeated"), F.when(F.col("__held").isNotNull(), "existing")))
    broken = counts.where((F.col("occurrences") > 0) & (~present | many | F.col("__held").isNotNull()))
    return broken.select(col(key).cast(kind).alias(key), F.explode(reasons).alias("reason"), "occurrences")


def check_references(child: DataFrame, child_column: str, parent: DataFrame,
                     parent_column: str) -> DataFrame:
    """Child values with no parent row and the number of child rows holding each.

    NULL children are not checked. Children are grouped first, so the anti-join
    shuffles one row per distinct value, never the raw child rows.
    """
    values = (child.where(col(child_column).isNotNull())
              .groupBy(col(child_column).alias(child_column))
              .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(col(parent_column).alias(child_column)).where(col(child_column).isNotNull())
    return values.join(parents, child_column, "left_anti").withColumn("rows", F.col("rows").cast("bigint"))


@dataclass(frozen=True)
class Constraint:
    kind: str
    column: str


def declared_constraints(target: TableDecl, source_types: dict[str, str] | None = None,
                         key: str | None = None) -> list[Constraint]:
    """Every constraint a target declares, in a stable order.

    ``cast`` rows are listed for columns whose declared type differs from the
    source's, when source types are given.
    """
    out: list[Constraint] = []
    for c in target.columns:
        if c.not_null:
            out.append(Constraint("not_null", c.name))
    for c in target.columns:
        if c.char_max is not None:
            out.append(Constraint("char_max", c.name))
    for c in target.columns:
        if c.check_expr:
            out.append(Constraint("check", c.name))
    for c in target.columns:
        if c.ref_table:
            out.append(Constraint("reference", c.name))
    if source_types is not None:
        for c in target.columns:
            st = source_types.get(c.name)
            if st is not None and st.upper() != c.data_type.upper():
                out.append(Constraint("cast", c.name))
    keys = [key] if key else target.key_columns[:1]
    for k in keys:
        out += [Constraint("key_null", k), Constraint("key_repeated", k), Constraint("key_existing", k)]
    return out


def violation_flags(conformed: DataFrame, target: TableDecl, key: str | None,
                    existing: DataFrame | None, parents: dict[str, DataFrame]) -> DataFrame:
    """Conformed rows with one boolean column per declared constraint.

    Flag columns are named ``kind:column``. Set-level constraints (repeated and
    existing keys, references) come from grouped joins, so the frame stays one
    Spark plan: key counts and parent lookups are shuffled by value, never
    collected. ``parents`` maps a referencing column to a frame of parent keys
    in a column of the same name.
    """
    flags: dict[str, Column] = {}
    cols = set(conformed.columns)
    for c in target.columns:
        conv = col(CONV + c.name) if CONV + c.name in cols else F.lit(False)
        if c.not_null:
            long = col(LONG + c.name) if LONG + c.name in cols else F.lit(False)
            flags[f"not_null:{c.name}"] = col(c.name).isNull() & ~conv & ~long
        if c.char_max is not None and LONG + c.name in cols:
            flags[f"char_max:{c.name}"] = col(LONG + c.name)
        if c.check_expr:
            flags[f"check:{c.name}"] = predicate_false(c.check_expr)
        if CONV + c.name in cols:
            flags[f"cast:{c.name}"] = col(CONV + c.name)
    df = conformed
    if key is not None:
        counts = (conformed.where(col(key).isNotNull()).groupBy(col(key).alias("__k"))
                  .agg(F.count(F.lit(1)).alias("__dups")))
        df = df.join(counts, col(key) == F.col("__k"), "left").drop("__k")
        flags[f"key_null:{key}"] = col(key).isNull()
        flags[f"key_repeated:{key}"] = F.coalesce(F.col("__dups") > 1, F.lit(False))
        if existing is not None:
            ek = existing.select(col(key).alias("__e")).where(F.col("__e").isNotNull()).distinct()
            df = df.join(ek.withColumn("__hit", F.lit(True)), col(key) == F.col("__e"), "left").drop("__e")
            flags[f"key_existing:{key}"] = F.coalesce(F.col("__hit"), F.lit(False))
    for c in target.columns:
        if c.ref_table and c.name in parents:
            name = f"__ref_{c.name}"
            # As arrays, the distinct parents aren't partitioned by the join's key. So the join shuffles
            # both sides, and Spark can split the rows of a parent that very many rows refer to.
            pk = (parents[c.name].select(col(c.name).alias(name)).where(F.col(name).isNotNull())
                  .distinct().select(F.array(name).alias(name), F.lit(True).alias(name + "_hit")))
            df = df.join(pk, F.array(col(c.name)) == F.col(name), "left").drop(name)
            flags[f"reference:{c.name}"] = col(c.name).isNotNull() & F.col(name + "_hit").isNull()
    payload = [x for x in conformed.columns]
    return df.select(*[col(x) for x in payload], *[v.alias(k) for k, v in flags.items()])


def flag_names(flagged: DataFrame) -> list[str]:
    return [c for c in flagged.columns if ":" in c]


def violation_counts(flagged: DataFrame) -> dict[str, int]:
    """Rows breaking each constraint, computed in one aggregation."""
    names = flag_names(flagged)
    if not names:
        return {}
    row = flagged.agg(*[F.count_if(col(n)).alias(n) for n in names]).collect()[0]
    return {n: int(row[n]) for n in names}


def constraint_report(spark, source: DataFrame, target: TableDecl, source_decl: TableDecl | None,
                      key: str | None, existing: DataFrame | None,
                      parents: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared constraint of ``target`` over converted source rows.

    One row per constraint, zero counts included; all counts come from one
    aggregation over the flagged rows.
    """
    from ferry.operators.columns import conform
    conformed = conform(spark, source, target, source_decl, allow_missing=True)
    stored = {f.name: f.dataType for f in source.schema.fields}
    source_types = {}
    for c in target.columns:
        if c.name in stored:
            decl = source_decl.column(c.name) if source_decl is not None else None
            source_types[c.name] = decl.data_type if decl is not None else stored[c.name].simpleString()
    wanted = declared_constraints(target, source_types, key)
    flagged = violation_flags(conformed, target, key, existing, parents)
    have = set(flagged.columns)
    aggs = [(F.count_if(col(f"{c.kind}:{c.column}")) if f"{c.kind}:{c.column}" in have
             else F.lit(0)).cast("bigint").alias(f"{c.kind}:{c.column}") for c in wanted]
    counts = flagged.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c.kind).alias("constraint_kind"), F.lit(c.column).alias("column_name"),
                               col(f"{c.kind}:{c.column}").alias("violations")) for c in wanted])
    return counts.select(F.inline(pairs))
