"""License notices found by voting on diagonals.

Every pair of neighbouring words of every text is hashed and joined with the places of the same
pair in the license templates. Pairs from one copied passage share the offset between text and
template, their diagonal, so matches are counted by diagonal. Diagonals that lie close together
belong to one passage with words added or left out and are merged. Each merged passage is then
verified: only places of the template that follow each other in the text too count, each once. A
passage counts when it holds enough of its template.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from xxhash import xxh64_intdigest

from ferry.llm.texts import add_columns

#: Phrases that name a license by themselves, wherever their words stand in a row.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Passages of well-known notices.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this "
           "software and associated documentation files to deal in the software without "
           "restriction including without limitation the rights to use copy modify merge publish "
           "distribute sublicense and or sell copies of the software",
    "apache": "you may not use this file except in compliance with the license you may obtain a "
              "copy of the license at http www apache org licenses license 2 0",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms "
           "of the gnu general public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc0": "dedicated to the public domain under cc0 1 0 universal",
}
#: Share of a notice's word pairs that a passage must hold.
LEAST_SHARE = 0.85
#: Diagonals at most this far apart may belong to one passage.
DRIFT = 3
#: Bytes that separate words: all ASCII but digits and letters.
SEPARATORS = bytes(i for i in range(128) if not re.match(rb"[0-9a-zA-Z]", bytes([i])))
SPACED = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def words_of(text: bytes | None) -> list[bytes]:
    """Words in lower case (A-Z only): runs of digits, letters and all characters beyond ASCII."""
    return (text or b"").translate(SPACED).lower().split()


def pair_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for each pair of neighbouring words."""
    hashes = _word_hashes(words)
    return (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ (hashes[1:] >> np.uint64(7))
            ^ hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def template_pairs(spark: SparkSession) -> DataFrame:
    """(pair, template, label, phrase, place, size) of each word pair of each template."""
    rows = [(int(pair), number, label, phrase, place, len(pairs))
            for number, (label, text, phrase) in enumerate(
                [(k, v, True) for k, v in PHRASES.items()] + [(k, v, False) for k, v in NOTICES.items()])
            for pairs in [pair_hashes(words_of(text.encode()))] for place, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair long, template int, label string, phrase boolean, "
                                       "place int, size int")


def places_in_order(diagonals: np.ndarray, places: np.ndarray) -> int:
    """The most template places that a passage holds in order, with small shifts between neighbours.

    ``places`` has a bit for each place that matches on the diagonal of the same position.
    """
    held = (places[:, None] >> np.arange(64)) & 1
    row, place = np.nonzero(held)
    shift = diagonals[row] - diagonals.min()
    # Of places that match one pair of the text, the last comes first, so that none follows another.
    order = np.lexsort((-place, shift + place))
    most = np.zeros((shift.max() + 2 * DRIFT + 1, 65), np.int8)
    for at, to in zip(shift[order].tolist(), place[order].tolist()):
        most[at + DRIFT, to + 1] = most[at:at + 2 * DRIFT + 1, :to + 1].max() + 1
    return int(most.max())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with the licenses that its text names.

    n_words; n_base, first_word and last_word: how many places hold a phrase of PHRASES, and the
    smallest and largest start among them (words from 0, null without any); base_labels: labels of
    these phrases; labels: these and the labels of all notices found, both distinct, sorted and
    joined by commas; score: the largest share of a template found, 0 without a match. Null and
    empty texts have no words. Repeated rows stay apart; other input columns aren't read.
    """
    def worker():
        def compute(texts):
            cut = [words_of(t) for t in texts]
            return [[len(words) for words in cut], [pair_hashes(words) for words in cut]]

        return compute

    pairs = add_columns(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")),
                        "n_words long, pairs array<long>", worker).drop("text")
    each = pairs.select("row", "doc_id", "n_words", F.posexplode_outer("pairs").alias("at", "pair"))
    # The templates are a few hundred rows, whatever the documents hold.
    met = each.join(F.broadcast(template_pairs(docs.sparkSession)), "pair", "left")
    votes = met.groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "size",
                        (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.expr("bit_or(shiftleft(1L, place))").alias("places"))
    # A phrase counts where it is whole: its diagonal is its first word.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    joined = votes.withColumn("new", F.when(
        F.col("phrase") | F.lag("diagonal").over(order).isNull()
        | (F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT), 1).otherwise(0))
    @F.pandas_udf("long")
    def verified(passages: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else places_in_order(
            np.array([d["diagonal"] for d in p]), np.array([d["places"] for d in p])) for p in passages], dtype="Int64")

    merged = joined.withColumn("passage", F.sum("new").over(order)).groupBy(
        "row", "doc_id", "n_words", "template", "label", "phrase", "size", "passage").agg(
        F.min("diagonal").alias("start"),
        F.max(F.bit_count("places")).alias("least"), F.bit_count(F.bit_or("places")).alias("most"),
        F.collect_list(F.struct("diagonal", "places")).alias("diagonals"))
    # One diagonal is in order by itself; others matter only with places that it lacks.
    unsure = F.when(F.col("most") > F.col("least"), F.col("diagonals"))
    passages = merged.withColumn("share", F.coalesce(verified(unsure), "least") / F.col("size"))
    whole = F.col("phrase") & (F.col("share") == 1)
    found = whole | (~F.col("phrase") & (F.col("share") >= LEAST_SHARE))
    labels = lambda kept: F.array_join(F.sort_array(F.collect_set(F.when(kept, F.col("label")))), ",")
    return passages.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(whole).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        labels(whole).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(~F.col("phrase") | whole, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that every document names."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
