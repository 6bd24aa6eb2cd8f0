"""Remove passages that stand more than once in a corpus.

A window of consecutive words is repeated when the same words start at another place, in the same
document or not. Comparing all windows of a large corpus moves many times its size, so two steps
narrow them down without losing any. Each window has an anchor, the least hash among its short word
sequences; equal windows have equal anchors, and few places in a text are anchors. Only windows
whose anchor occurs twice are then hashed whole and counted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ferry.llm.texts import add_columns, durable

WINDOW = 35
#: Words in the sequences among which a window's anchor is chosen.
ANCHOR = 8
FACTOR = 0x9E3779B97F4A7C15


def sequence_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    power = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    total, done, span, factor = None, 0, 1, FACTOR
    while True:  # sums over 1, 2, 4, ... words, put together as the bits of size tell
        if size & span:
            shifted = power[done:]
            scale = np.uint64(pow(FACTOR, done, 1 << 64))
            total = shifted * scale if total is None else total[:len(shifted)] + shifted * scale
            done += span
        if 2 * span > size:
            break
        power = power[:-span] + power[span:] * np.uint64(factor)
        factor, span = factor * factor % (1 << 64), 2 * span
    total = total[:max(0, len(words) - size + 1)]
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def _running(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``size`` values in a row."""
    span = 1
    while 2 * span <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - size + span], values[size - span:]) if size > span else values


def window_anchors(words: list[bytes], window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and the hash at each place that is an anchor of some window."""
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    short = sequence_hashes(words, anchor)
    width = window - anchor + 1
    least = _running(short, width, np.minimum)
    # A place is an anchor if one of the windows over it has no smaller hash than its own.
    around = np.pad(least, width - 1, constant_values=0)
    return least, short[_running(around, width, np.maximum) == short]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """One row for each doc_id of ``docs`` (doc_id, text): n_words, n_removed and kept.

    Words are runs without ASCII white space. Every word in a window of ``window`` words that also
    starts elsewhere is removed, at all its places; windows are judged on the texts as given.
    ``kept`` holds the other words, joined by spaces. Null texts, and texts without words, have
    none. Rows with equal doc_id count as one document with the greatest of their texts; rows
    without a doc_id are left out. Other columns aren't read.
    """
    texts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("text").cast("string")).alias("text"))

    def find_anchors():
        return lambda found: [[window_anchors((t or b"").split(), window, anchor)[1].view(np.int64)
                               for t in found]]

    # Read from the rows as given: a repeated doc_id only adds anchors to look at, and the texts
    # are shuffled just once, below.
    places = add_columns(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), "anchors array<long>",
                         find_anchors).select("doc_id", F.explode("anchors").alias("anchor"))
    # Stored, so that the join below shuffles both sides and Spark can split a very common anchor.
    twice = durable(places.groupBy("anchor").count().where("count > 1").select("anchor"))
    suspects = places.join(twice, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def hash_windows():
        def compute(found, anchors):
            starts, hashes = [], []
            for text, own in zip(found, anchors, strict=True):
                words = text.split()
                least = window_anchors(words, window, anchor)[0].view(np.int64)
                at = np.flatnonzero(np.isin(least, own))
                starts.append(at.astype(np.int32))
                hashes.append(sequence_hashes(words, window).view(np.int64)[at])
            return [starts, hashes]

        return compute

    windows = add_columns(texts.join(suspects, "doc_id"), "starts array<int>, hashes array<long>",
                          hash_windows, use=("anchors",)).select(
        "doc_id", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select(
        "doc_id", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"))
    # The negated hash is a key that the count isn't partitioned by. So the join shuffles both sides,
    # and Spark can split the places of a very common window over tasks.
    repeated = windows.groupBy("hash").count().where("count > 1").select(F.bitwise_not("hash").alias("key"))
    covered = (windows.select("doc_id", "start", F.bitwise_not("hash").alias("key")).join(repeated, "key")
               .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))

    def remove():
        def compute(found, starts):
            counts, removed, kept = [], [], []
            for text, own in zip(found, starts, strict=True):
                words = (text or b"").split()
                change = np.zeros(len(words) + 1, np.int64)
                at = np.array(own or [], np.int64)
                change[at] += 1
                change[at + window] -= 1
                stays = np.cumsum(change[:-1]) == 0
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join([w for w, s in zip(words, stays.tolist(), strict=True) if s]
                                      if own else words).decode("utf-8", "replace"))
            return [counts, removed, kept]

        return compute

    return add_columns(texts.join(covered, "doc_id", "left"),
                       "n_words long, n_removed long, kept string", remove, use=("starts",)).drop("text")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    found = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
