"""Mix sources to target weights.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1
(as they are) and normalised. The exponent is found by bisection so that the mix is as even as
possible while no source repeats more than allowed, or so that it has a given entropy. A source's
weight buys a number of tokens: whole passes over the source, then one partial pass through its
documents in a random order, taken in blocks and cut within the last block.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ferry.llm.texts import durable

#: Most passes over any source, in tokens bought per token at hand.
MAX_REPEATS = 1.5
#: Documents in a block, on average.
BLOCK_ROWS = 512
#: Each pass over the sources tries this many exponents: five bisections at once.
TRIED = 31
PASSES = 4
#: Up to so many sources their plan is sent to every executor; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000


def find_exponent(sources: DataFrame, budget: float, max_repeats: float | None,
                  entropy: float | None) -> float:
    """The smallest exponent in 0 to 1 that keeps to the repetition limit and the entropy.

    ``sources`` has one row (tokens > 0, share) for each source. Both get better as the exponent
    grows; 1, the natural mix, is returned when no smaller one serves.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * (i + 1) / (TRIED + 1) for i in range(TRIED)]
        sums = sources.agg(*(F.struct(
            F.sum(F.pow("share", F.lit(x))),
            F.sum(F.pow("share", F.lit(x)) * F.log("share") * x),
            F.max(F.pow("share", F.lit(x)) / F.col("tokens"))).alias(f"x{i}")
            for i, x in enumerate(tried))).first()
        fits = [(max_repeats is None or most / total * budget <= max_repeats)
                and (entropy is None or log(total) - logs / total <= entropy)
                for total, logs, most in sums]
        first = fits.index(True) if True in fits else TRIED
        low, high = [low, *tried][first], [*tried, high][first]
    return high


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS,
                entropy: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source and others) with n_tokens, weight and copies.

    ``copies`` says how often the mix holds the row: 0 leaves it out. Tokens are words between
    white space. ``budget`` is the size of the mix in tokens, by default that of all documents;
    a source gets its part of it to within one document. ``entropy`` (in nats) is the most that the
    weights may have. Rows without a source form a source of their own. A source without any
    tokens has weight 0 and stays as it is. Rows of equal source and doc_id are kept or left out
    together. Input columns with the names of new ones are replaced.
    """
    counted = docs.drop("n_tokens", "weight", "copies").withColumns({
        "n_tokens": F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long"),
        "_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
        "_spot": F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) / float(1 << 52)})
    narrow = durable(counted.select("_source", "n_tokens", "_spot"))
    sources = durable(narrow.groupBy("_source").agg(F.sum("n_tokens").alias("tokens"),
                                                    F.count("*").alias("rows")).where("tokens > 0"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    bought = float(total if budget is None else budget)
    shares = sources.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    raised = F.pow("share", F.lit(find_exponent(shares, bought, max_repeats, entropy) if total else 1.0))
    tokens = raised / F.lit(shares.agg(F.sum(raised)).first()[0] or 1.0) * bought
    plan = durable(shares.select(
        "_source", (tokens / max(bought, 1.0)).alias("weight"),
        F.floor(tokens / F.col("tokens")).alias("passes"),
        (tokens - F.floor(tokens / F.col("tokens")) * F.col("tokens")).alias("rest"),
        F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks")))

    decided = plan.join(_cuts(narrow, plan), "_source", "left").select("_source", "weight", "passes", "cut")
    if plan.count() <= BROADCAST_SOURCES:
        decided = F.broadcast(decided)
    extra = F.when(F.col("_spot") < F.col("cut"), 1).otherwise(0)
    return counted.join(decided, "_source", "left").withColumns({
        "weight": F.coalesce("weight", F.lit(0.0)),
        "copies": F.coalesce(F.col("passes") + extra, F.lit(1)).cast("int"),
    }).drop("_source", "_spot", "passes", "cut")


def _cuts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """(_source, cut): the partial pass through a source takes the documents with a spot below cut."""
    placed = docs.join(plan.select("_source", "rest", "blocks"), "_source").withColumn(
        "block", F.floor(F.col("_spot") * F.col("blocks")))
    blocks = placed.groupBy("_source", "block", "blocks", "rest").agg(F.sum("n_tokens").alias("held"))
    upto = F.sum("held").over(Window.partitionBy("_source").orderBy("block"))
    last = blocks.withColumn("before", upto - F.col("held")).where(
        "before <= rest AND rest < before + held").select("_source", "block", "before")
    # Only the block in which the pass ends is looked at by document: BLOCK_ROWS rows a source.
    upto = F.sum("n_tokens").over(Window.partitionBy("_source").orderBy("_spot")) + F.col("before")
    ended = F.col("upto") - F.col("n_tokens") / 2 > F.col("rest")
    return (placed.join(last, ["_source", "block"]).withColumn("upto", upto)
            .groupBy("_source").agg(F.coalesce(
                F.min(F.when(ended, F.col("_spot"))),
                F.max((F.col("block") + 1) / F.col("blocks"))).alias("cut")))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How often a mix of all sources, none repeated too often, holds each document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
