"""Each step of the corpus pipeline on documents with odd rows among them, and the whole run."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    """Given documents and made-up ones: no id, repeated ids, copies, null and empty texts."""
    given = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("score", F.lit("own"))
    first = given.where("lang = 'en' AND n_chars > 500").orderBy("doc_id").first()
    other = " ".join(reversed(first.text.split()))
    rows = [(None, other, None, "web", 1, "a"), (None, first.text, None, None, 1, "b"),
            (first.doc_id, first.text, "en", first.source, 1, "c"), (9001, None, None, "web", 0, None),
            (9002, "", "en", "web", 0, "d"), (9003, "Mail ann@mail.example.org or call +1 555 010 9999.", "en", "", 9, "e")]
    return given.unionByName(spark.createDataFrame(rows, SCHEMA), allowMissingColumns=True).select(*SCHEMA.split()[::2])


def steps():
    return dict(pipeline.STAGES)


def test_documents_in_known_languages_stay(spark, docs):
    kept = steps()["language"](spark, docs, "").collect()
    assert len(kept) > 0.95 * docs.count() and all(r.text for r in kept)
    assert [r.score for r in kept if r.doc_id is None] == ["a", "b"]
    assert kept[0].score == "own"


def test_one_row_of_each_group_of_near_copies_stays(spark, docs):
    for rows in (docs, docs.where("doc_id IS NOT NULL AND score = 'own'")):
        kept = steps()["near copies"](spark, rows, "")
        assert kept.columns == docs.columns
        texts = [r.text or "" for r in kept.collect()]
        assert len(texts) == len(set(texts)) < rows.count()
        assert ({r.text for r in rows.where("score = 'a'").collect()} <= set(texts))


def test_personal_data_is_masked(spark, docs):
    masked = {r.doc_id: r.text for r in steps()["personal data"](spark, docs, "").where("doc_id > 9000").collect()}
    assert masked == {9001: None, 9002: "", 9003: "Mail <email> or call <phone>."}


def test_mixing_repeats_or_leaves_out_rows(spark, docs):
    mixed = steps()["mix"](spark, docs, "")
    assert mixed.columns == docs.columns and mixed.exceptAll(docs).count() < docs.count()
    assert mixed.distinct().exceptAll(docs.distinct()).count() == 0


def test_run_encodes_what_the_steps_keep(spark, sf0001):
    found = pipeline.run(spark, sf0001)
    assert 0 < found.count() and found.where("size(token_ids) <> n_tokens").count() == 0


def test_run_over_no_documents(spark, docs, folder):
    docs.where("false").write.parquet(f"{folder}/documents.parquet")
    assert pipeline.run(spark, folder).count() == 0
