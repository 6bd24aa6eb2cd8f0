"""Prepare a corpus for training: five steps from raw documents to token ids.

Each step takes (spark, docs, sf_dir), works on all documents that the step before kept, and
returns a DataFrame; all but the last return the columns of the documents. ``run`` stores each
step's result in the cluster's shared folder, so a lost executor costs no earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import bpe, langid, mixing, personal, simhash
from ferry.llm.texts import durable
from ferry.session import new_work_dir


def _under_new_names(docs: DataFrame, needed: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all but the needed columns renamed, and the columns that undo it.

    Operators replace columns that are named like their results.
    """
    names = {c: c if c in needed else f"_own{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(new).alias(c) for c, new in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language known from the labelled ones, and texts without a letter."""
    identifier = langid.train(docs.where(langid.learnable()))
    rows, columns = _under_new_names(docs, ("text",))
    return langid.identify(rows, identifier).where("NOT rejected").select(*columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Where any doc_id is missing or repeats, rows are numbered first, and one row of each group stays.
    """
    key, columns = "doc_id", [F.col(f"`{c}`") for c in docs.columns]
    if not docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        key, docs = "_row", durable(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(docs.select(F.col(key).alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return docs.join(firsts, key, "left_semi").select(*columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return personal.mask_personal_data(docs, personal.train(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    rows, columns = _under_new_names(docs, ("doc_id", "text", "source"))
    mixed = mixing.mix_sources(rows).where("copies > 0")
    return mixed.select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode_documents(docs, tokenizer).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the prepared corpus, from the documents in ``sf_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, step) in enumerate(STAGES):
        path = f"{folder}/{number}"
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
