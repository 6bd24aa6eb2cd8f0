"""What each filter of a chain removes, for every order in which the chain could run.

A document is known by the set of filters that it fails, a mask of a few bits. Each mask stands for
one wide integer with a field of 64 bits for every outcome of every step of every order. The sum of
these integers over the documents of a part then holds all the counts side by side. No field can
run over into the next, as there are fewer than 2**64 documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.texts import durable

#: Outcomes of a step for a document; each of the losses given adds one.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")


def packed_outcomes(mask: int, filters: int, losses: int) -> int:
    """All outcomes for one document as a wide integer.

    The lowest ``filters`` bits of ``mask`` say which filters it fails; the next ``losses`` bits, in
    which respects it would be a loss.
    """
    cells = []
    for order in permutations(range(filters)):
        gone = False
        for step in order:
            fails = bool(mask >> step & 1)
            removed = fails and not gone
            redundant = fails and gone
            gone = gone or fails
            alone = mask & (1 << filters) - 1 == 1 << step
            cells.append([not gone, removed, redundant, alone,
                          *(removed and bool(mask >> filters + i & 1) for i in range(losses))])
    return int.from_bytes(np.array(cells, "<u8").tobytes(), "little")


def audit_orders(rows: DataFrame, part: str, filters: list[str], losses: list[str]) -> DataFrame:
    """Counts per value of ``part``, filter order and step.

    ``filters`` name boolean columns of ``rows``, true where a row fails; a column's name stands for
    its filter in ``filter_order``. ``losses`` name boolean columns of rows that should stay. All
    permutations are tried, so six filters are about the most to ask for. Null counts as false, and
    rows with a null ``part`` form a part of their own.

    Returns ``part``, filter_order, step (from 1), kept (after the step), removed (by it), redundant
    (fail this filter, removed earlier), unique_fails (fail this filter alone), for each loss
    ``<loss>_lost`` (removed by the step), and shapley: the rows that the step's filter removes,
    summed over all orders.
    """
    columns = [*filters, *losses]
    mask = sum((F.coalesce(F.col(c).cast("int"), F.lit(0)) * (1 << i) for i, c in enumerate(columns)), F.lit(0))
    # However many rows there are, a part has at most one row here for each mask.
    masks = rows.groupBy(F.col(part), mask.alias("mask")).agg(F.count("*").alias("n"))
    names = [*OUTCOMES, *(f"{c}_lost" for c in losses)]
    orders = list(permutations(range(len(filters))))
    steps = np.array(orders).ravel()
    size = len(steps) * len(names) * 8

    def unpack(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(int(n) * packed_outcomes(int(m), len(filters), len(losses))
                    for m, n in zip(group["mask"], group["n"], strict=True))
        counts = np.frombuffer(total.to_bytes(size, "little"), "<u8").reshape(-1, len(names)).astype(np.int64)
        removed = np.bincount(steps, counts[:, 1], len(filters)).astype(np.int64)
        out = pd.DataFrame(counts, columns=names)
        out.insert(0, part, [group[part].iloc[0]] * len(steps))
        out.insert(1, "filter_order", np.repeat(["".join(filters[i] for i in o) for o in orders], len(filters)))
        out.insert(2, "step", np.tile(np.arange(1, len(filters) + 1), len(orders)))
        return out.assign(shapley=removed[steps])

    kind = rows.schema[part].dataType.simpleString()
    schema = f"`{part}` {kind}, filter_order string, step int, " + ", ".join(f"`{n}` long" for n in [*names, "shapley"])
    return masks.groupBy(part).applyInPandas(unpack, schema)


def copies_of_earlier(rows: DataFrame, digest: str, key: str = "doc_id") -> DataFrame:
    """``rows`` with copy: whether a row with a smaller ``key`` has the same ``digest``.

    Rows without a key come after all others.
    """
    firsts = durable(rows.groupBy(digest).agg(F.min(key).alias("_first"), F.count("*").alias("_rows"))
                     .where("_rows > 1").drop("_rows"))
    later = F.col("_first").isNotNull() & (F.col(key).isNull() | (F.col("_first") < F.col(key)))
    return rows.join(firsts, digest, "left").withColumn("copy", later).drop("_first")


def text_faults(text: Column) -> dict[str, Column]:
    """Filters on one text: too few words, too many repeated ones, too many capitals, odd signs."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """How five filters of documents overlap, by language and order, and what good or toxic text they remove.

    Filter E removes copies of a document with a smaller doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = durable(spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        *(fault.alias(name) for name, fault in text_faults(text).items())))
    labels = spark.read.parquet(f"{tables}/labels.parquet").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    marked = copies_of_earlier(docs, "digest").withColumnRenamed("copy", "E").join(labels, "doc_id", "left")
    return audit_orders(marked, "part", [*"ABCDE"], ["good", "toxic"])
