"""Exact duplicates, compared by recipes of chunks instead of by whole texts.

Texts are cut at places that their content sets, so a passage gives the same chunks wherever it
stands. Each distinct chunk moves once from each task, to make sure that no other chunk has its
identifier. From then on a text is the ordered list of its chunks' identifiers: about one byte
for every forty of text, which is all that is grouped and joined.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.texts import durable

#: White space that counts as one space.
SPACES = r"[\x20\x09-\x0D]+"
#: A chunk ends after 512 characters or more, before a word that starts with certain letters and
#: follows certain others; where none comes, after 4,096 characters or with the text.
CHUNK = r"(?s).{511,4095}?[a-h] (?=[b-f][a-i])|.{1,4096}"


def normalised(text: str = "text") -> Column:
    """The text with one space for each run of white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), SPACES, " ")


def chunks(text: Column) -> Column:
    """The text's chunks in order. They join to the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, seed: int) -> Column:
    """128 bits that stand for a chunk."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def verified_seed(parts: DataFrame) -> int:
    """The first seed that gives all different chunks in ``parts`` (chunk) different identifiers."""
    for seed in count():
        distinct = parts.select(identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return seed


def find_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) without text, with keep_id, group_size and kept.

    Texts are equal when they differ only in white space between or around characters, one space or
    more for one space or more. Of a group of equal texts one row is kept, that with the smallest
    doc_id, which is the group's keep_id; rows without a doc_id come last, and of rows with the same
    doc_id any one is kept. A null text counts as empty. Input columns with the names of new ones are
    replaced.
    """
    cut = chunks(normalised())
    seed = verified_seed(docs.select(F.explode(cut).alias("chunk")))
    rows = durable(docs.withColumns({
        "_recipe": F.transform(cut, lambda c: identifier(c, seed)),
        "_row": F.monotonically_increasing_id()}).drop("text", "keep_id", "group_size", "kept"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row").alias("row")))
    shared = durable(rows.groupBy("_recipe").agg(F.count("*").alias("group_size"), first.alias("_first"))
                     .where("group_size > 1"))
    found = rows.join(shared, "_recipe", "left")
    alone = F.col("_first").isNull()
    return found.withColumns({
        "keep_id": F.when(alone, F.col("doc_id")).otherwise(F.col("_first.doc_id")),
        "group_size": F.coalesce("group_size", F.lit(1)).cast("long"),
        "kept": alone | (F.col("_row") == F.col("_first.row")),
    }).drop("_recipe", "_row", "_first")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal ones, for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(normalised().cast("binary"), 256)
    return find_duplicates(docs.withColumn("text_sha256", digest)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
