"""What the models learn from, what operators do with empty tables, and what the encoder remembers."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferry.llm import bpe, imatch, langid, personal, quality, texts, vectors


@pytest.fixture(scope="module")
def every(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


def test_a_language_with_only_long_texts_is_learned(every):
    long = every.withColumn("text", F.when(F.col("lang") == "de", F.repeat(
        F.concat("text", F.lit(" ")), F.floor(F.lit(25_000) / F.length("text")).cast("int") + 1)).otherwise(F.col("text")))
    assert long.where("lang = 'de' AND length(text) > 20000").count() > 20
    found = langid.identify(long.where("lang = 'de'"), langid.train(long)).groupBy("lang_pred", "rejected").count()
    share = {(r.lang_pred, r.rejected): r["count"] for r in found.collect()}
    assert share["de", False] > 0.95 * sum(share.values())


def test_an_excerpt_covers_the_text(spark):
    rows = spark.createDataFrame([("".join(map(str, range(9000))),), ("short",), (None,), ("ab" * 50,)], "text string")
    whole, short, none, even = (r[0] for r in rows.select(texts.excerpt("text", 100)).collect())
    assert (short, none, even) == ("short", None, "ab" * 50)
    assert whole.startswith("012345678910") and whole.endswith("8999") and len(whole) == 8 * 12 + 7


def test_empty_tables_give_no_rows(every, spark):
    empty = every.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = [langid.identify(empty, langid.train(empty)), quality.score_quality(empty, quality.train(empty, labels)),
             personal.find_personal_data(empty, personal.train(empty)), imatch.compare_with_edits(empty),
             vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>, label int"))]
    assert [f.count() for f in found] == [0] * 5
    # Texts without any label to learn from have defined results too.
    assert langid.identify(every, langid.train(empty)).where("rejected AND lang_pred = 'und'").count() == every.count()
    assert quality.score_quality(every, quality.train(every, labels)).where("score BETWEEN 0 AND 1").count() == every.count()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_memory_of_encoded_text_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY_BYTES", 300_000)
    codec = bpe.Codec(bpe.Vocabulary(bpe.read_tokenizer(tokenizer)))
    plain = Tokenizer.from_file(tokenizer)
    for i in range(40):
        # Made-up code with indented lines and long strings without a space.
        block = "".join(f"\n{' ' * (j % 5)}  name{i * 50 + j} = {'x' * j * 9}{i}  " for j in range(50)) + " a b<|endoftext|> \n"
        (ids, count, decoded), = codec([block.encode()])
        wanted = plain.encode(block, add_special_tokens=False).ids
        assert (ids, count, decoded) == (",".join(map(str, wanted)), len(wanted), block)
        kept = {**codec.known, **codec.older}
        assert max(map(len, kept)) <= bpe.MEMORY_CHARS
        assert sum(len(a) + len(b) for a, b in kept.items()) < 2 * 300_000 + 200_000
    assert codec.older


def test_successors_of_scattered_ids(spark):
    ids = spark.range(20_000).select(F.xxhash64("id").alias("doc_id"))
    order = sorted((r.doc_id for r in ids.collect()), reverse=True)
    found = {r.doc_id: r.next_id for r in imatch.successors(ids).collect()}
    assert found == dict(zip(order, [*order[1:], order[0]]))
    assert imatch.successors(ids.where("false")).count() == 0
