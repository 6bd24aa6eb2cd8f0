"""I-Match fingerprints: hashes of a document's telling terms.

Terms in a band of inverse document frequencies form the lexicon: rarer ones are noise, more common
ones say nothing. Random subsets of the lexicon, from a twelfth of it to a very small part, each
give one hash of the document's distinct terms in that subset. An edit changes only the
subsets that hold an added or removed term, so the share of equal hashes tells how alike two
documents are, short ones by the large subsets and long ones by the small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ferry.llm.texts import durable

#: Shares of the documents that a term of the lexicon may occur in. The lower one bounds the
#: lexicon: it has at most (distinct terms in a mean document) / LEAST_SHARE terms.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.2
#: Subsets at each rate, and the rates: parts of the lexicon in one subset.
SUBSETS = 10
RATES = (1 / 12, 1 / 48, 1 / 192)


def distinct_terms(text: str) -> Column:
    """Distinct runs of letters, digits and all characters beyond ASCII, in lower case."""
    return F.array_distinct(F.split(F.lower(F.col(text)), r"[\x00-/:-`{-\x7F]+"))


def lexicon(texts: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """(term, subset, code) for each subset that holds a term in the band of ``texts`` (text)."""
    rows = texts.count()
    terms = texts.select(F.explode(distinct_terms("text")).alias("term")).where("term != ''")
    band = terms.groupBy("term").count().where(
        (F.col("count") >= max(2.0, least * rows)) & (F.col("count") <= max(2.0, most * rows)))
    member = lambda number, rate: F.when(
        F.pmod(F.xxhash64(F.lit(number), F.col("term")), F.lit(1 << 30)) < int(rate * (1 << 30)), number)
    held = F.array_compact(F.array(*(member(i, r) for i, r in enumerate(
        r for r in RATES for _ in range(SUBSETS)))))
    return band.select("term", F.explode(held).alias("subset"), F.xxhash64("term").alias("code"))


def fingerprints(texts: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, text_sha256, prints) of ``texts`` (keys, text).

    ``prints`` has a hash for each subset of the lexicon ``terms``, 0 where the text has no term.
    A text without any term in the lexicon has one hash, of itself. ``keys`` tell the texts apart.
    """
    # Digests come first: beside explode they would be computed again for every term.
    whole = texts.withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256))
    keys = [*keys, "text_sha256"]
    each = whole.select(*keys, F.explode(distinct_terms("text")).alias("term"))
    # The lexicon's size is bounded by the least share of documents, not by their number.
    met = each.join(F.broadcast(terms), "term", "left")
    # Terms are distinct, so the exclusive or of their hashes names their sorted list in any order.
    hashes = met.groupBy(*keys, "subset").agg(F.bit_xor("code").alias("codes"))
    short = lambda value: F.shiftright(value, 32).cast("int")
    found = hashes.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.when(
        F.col("subset").isNotNull(), F.struct("subset", short(F.xxhash64("codes")))))).alias("found"))
    every = F.array(*(F.coalesce(F.col("found")[i], F.lit(0)) for i in range(SUBSETS * len(RATES))))
    own = F.array(short(F.xxhash64("text_sha256")))
    return found.select(*keys, F.when(F.size("found") > 0, every).otherwise(own).alias("prints"))


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among the subsets that have a term in either text."""
    pairs = F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b"))
    used = F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0))
    same = F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != 0))
    return F.coalesce(F.try_divide(F.size(same), F.size(used)), F.lit(0.0)).cast("double")


def successors(ids: DataFrame) -> DataFrame:
    """``ids`` with next_id, the next smaller doc_id; after the smallest comes the largest.

    Ids are distinct and sorted over all tasks. The next one is the row before, or for the first row
    of a task the last one of the task below.
    """
    placed = durable(ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                     .withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)  # such an id is the task's number and the row's place in it
    inside = placed.select((F.col("_at") + 1).alias("_at"), F.col("doc_id").alias("_inside"))
    tops = placed.groupBy(task.alias("_task")).agg(F.max("doc_id").alias("top"))
    # One row for each task.
    below = tops.select("_task", F.lag("top").over(Window.orderBy("_task")).alias("_below"))
    largest = ids.agg(F.max("doc_id")).first()[0]
    return (placed.join(inside, "_at", "left").join(F.broadcast(below), task == F.col("_task"))
            .withColumn("next_id", F.coalesce("_inside", "_below", F.lit(largest)))
            .drop("_at", "_task", "_inside", "_below"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` (doc_id, text), of edited versions and how alike they are.

    In the edited version the last third of the characters gives way to as many from the start of
    the next document, by descending doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (the likeness to the edited text and to the next
    document, 0 to 1). Null texts count as empty. Rows with equal doc_id count as one document with
    the longest of their texts; rows without a doc_id are left out. Other columns aren't read.
    """
    plain = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text").cast("long")
    texts = plain.groupBy("doc_id").agg(F.max(F.struct(size, "text"))["text"].alias("text"))
    terms = durable(lexicon(plain))
    order = durable(successors(plain.groupBy("doc_id").agg(F.max(size).alias("n_chars"))))

    third = F.floor(F.col("n_chars") / 3).cast("int")
    heads = order.withColumnsRenamed({"doc_id": "edited_id", "next_id": "doc_id"}).join(
        texts, "doc_id").select(F.col("edited_id").alias("doc_id"), "n_chars",
                                F.substring("text", F.lit(1), third).alias("head"))
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third)
    versions = texts.join(heads, "doc_id").select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), "text"),
        F.struct(F.lit(True).alias("edited"), F.concat(kept, "head").alias("text")))).alias("v")).select(
        "doc_id", "v.edited", "v.text")
    prints = durable(fingerprints(versions, terms, ["doc_id", "edited"]))

    own = prints.where("NOT edited").select("doc_id", "prints")
    edits = prints.where("edited").select("doc_id", F.col("text_sha256").alias("edited_sha256"),
                                          F.col("prints").alias("edited_prints"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("prints").alias("next_prints"))
    joined = lambda c: F.array_join(F.transform(c, lambda x: F.lower(F.lpad(F.hex(
        x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")
    return order.join(own, "doc_id").join(edits, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", joined("prints").alias("fingerprint"),
        joined("edited_prints").alias("edited_fingerprint"),
        likeness("prints", "edited_prints").alias("near_edited"),
        likeness("prints", "next_prints").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up when a third of the text changes."""
    return compare_with_edits(spark.read.parquet(f"{tables}/documents.parquet"))
