"""Try refused rows again, after their sources were mended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.identifiers import col
from ferry.loads.quarantine import KEEP, REFUSED, judge, open_stage, quarantine_of, record_parts
from ferry.loads.transfer import Transfer
from ferry.operators.checks import violation_flags
from ferry.operators.columns import conform, target_columns
from ferry.operators.rows import filter_condition, latest_row_per_key
from ferry.plans.config import ConfigRow


def retry_refused(transfer: Transfer, row: ConfigRow, version: str | None = None) -> DataFrame:
    """Load the rows of a target's quarantine that now pass, and say why each other one stays out.

    Tried is the source's present row with the refused key, the one with the latest ``version`` if the
    source can hold several. Loaded rows leave the quarantine, and those refused again stay there with
    their present violations. Refusals without a key can't be tried and stay as they are.

    Returns a row for each key: target, source_key, outcome, broken (the columns at fault, only where it
    is refused) and refusals (how often it had been refused). outcome is gone (the source lacks the key),
    present (the target has it), unselected (the config row's condition leaves it out), refused or loaded.
    """
    wh, key = transfer.warehouse, row.pkey
    decl, aside_name = transfer.catalog.get(row.target), quarantine_of(row.target)
    stage_id, marks = open_stage(transfer, row)
    aside = wh.read_target(aside_name, transfer.spark.createDataFrame([], REFUSED).schema)
    keys = aside.where("source_key IS NOT NULL").groupBy("source_key").agg(
        F.count_distinct("refused_id").alias("refusals"))
    wanted = keys.select(F.col("source_key").alias(key))

    source = transfer.sources.read(row.source)
    found = source.where(col(key) > 0).join(wanted, key, "left_semi").select(*(col(c) for c in source.columns))
    now = latest_row_per_key(found, key, version).drop("versions") if version else found.dropDuplicates([key])
    now = now.checkpoint()  # as many rows as were refused; used for the keys and for the load
    held = wh.read_target(row.target, decl).select(col(key)).join(wanted, key, "left_semi").distinct()
    tried = filter_condition(now.join(held, key, "left_anti"), row.condition)
    conformed = conform(transfer.spark, tried, decl, transfer.catalog.get(row.source), keep=tuple(source.columns))
    judged = judge(violation_flags(conformed, decl, key, None, transfer.parents(decl)), key, (key,))

    verdicts = judged.select(col(KEEP + key).cast("bigint").alias("source_key"), "reasons",
                             F.col("violations").alias("now_violations"), F.col("source_row").alias("now_row"))
    outcome = (F.when(F.col("found").isNull(), "gone").when(F.col("held").isNotNull(), "present")
               .when(F.col("reasons").isNull(), "unselected").when(F.size("reasons") > 0, "refused").otherwise("loaded"))
    broken = F.array_sort(F.array_distinct(F.transform("now_violations", lambda v: v.column_name)))
    outcomes = (keys.join(now.select(col(key).cast("bigint").alias("source_key"), F.lit(True).alias("found")), "source_key", "left")
                .join(held.select(col(key).cast("bigint").alias("source_key"), F.lit(True).alias("held")), "source_key", "left")
                .join(verdicts, "source_key", "left")
                .select("source_key", outcome.alias("outcome"), "refusals", "now_violations", "now_row",
                        F.coalesce(broken, F.array().cast("array<string>")).alias("broken"))).checkpoint()

    # Rows are loaded before they leave the quarantine: after a crash in between they are found present.
    wh.write_load(row.target, judged.where(F.size("reasons") == 0).select(*(col(c) for c in target_columns(conformed))),
                  f"{stage_id}-retry", replace=False)
    left = aside.join(outcomes.select("source_key", "outcome", "now_violations", "now_row"), "source_key", "left")
    left = left.where(~F.col("outcome").eqNullSafe("loaded")).withColumns({
        "violations": F.coalesce("now_violations", "violations"), "source_row": F.coalesce("now_row", "source_row")})
    wh.write_load(aside_name, left.select(*aside.columns), f"{stage_id}-retry", replace=True)
    record_parts(transfer, row, stage_id, marks, judged)
    return outcomes.select(F.lit(row.target).alias("target"), "source_key", "outcome", "broken", "refusals")
