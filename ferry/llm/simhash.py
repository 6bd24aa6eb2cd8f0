"""SimHash near-duplicates, found by meeting in the middle between two fingerprints.

Two 64-bit fingerprints that differ in at most 2r bits have a common variant within r bits of
both. So every distinct fingerprint emits all its variants within r bits, and a shuffle on the
variants brings all near pairs together. At most 1 + 64 fingerprints (for r = 1) lie around a
variant, however many documents there are, so no group can grow with the data.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from xxhash import xxh64_digest

from ferry.llm.components import connected_components
from ferry.llm.texts import add_columns, durable

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = b"".join([xxh64_digest(b" ".join(s), HASH_SEED) for s in spans])
    n = len(hashes) // 8
    # One byte per bit, eight bytes to a lane: up to 255 rows add up without a carry.
    lanes = np.unpackbits(np.frombuffer(hashes, np.uint8)).view(np.uint64).reshape(n, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 255):
        ones += lanes[at:at + 255].sum(0, dtype=np.uint64).view(np.uint8)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` (doc_id, text and any others) with fingerprint and component_id.

    Words are runs without ASCII white space, with A-Z in lower case. Texts with fewer than
    ``shingle`` words hash as one shingle. Null, empty and blank texts have fingerprint zero and
    link like any other. Documents link at ``max_bits`` (an even number) or fewer differing bits;
    component_id is the smallest doc_id reachable, null only if all ids there are null.
    Repeated rows stay. Input columns named fingerprint or component_id are replaced.
    """
    if max_bits % 2 or not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be 0, 2, 4 or 6")

    def worker():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    prints = durable(add_columns(docs.select("doc_id", "text"), "fp long", worker).drop("text")
                     if set(docs.columns) == {"doc_id", "text"}
                     else add_columns(docs, "fp long", worker).drop("fingerprint", "component_id"))
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(_close_pairs(classes.select("fp"), max_bits))
    classes = (classes.join(groups, F.col("fp") == F.col("node"), "left")
               .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("fp", "component_id")
    return (prints.join(classes, "fp")
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fp"), 16, "0"))).drop("fp"))


def _close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other."""
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1)
             for bits in combinations(range(64), n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    variants = prints.select("fp", F.explode(F.array(*map(F.lit, signed))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"))
    # All fingerprints around a variant are within max_bits of each other: links to the least do.
    met = variants.withColumn("least", F.min("fp").over(Window.partitionBy("variant")))
    return (met.where("fp != least").select(F.col("fp").alias("a"), F.col("least").alias("b"))
            .distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
