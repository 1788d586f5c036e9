"""The stages of the corpus pipeline, one after the other."""

import corpus_pipeline
from tests.helpers import data_dir


def test_every_document_is_kept_once_or_dropped_for_a_reason(spark):
    docs = corpus_pipeline.read(spark, data_dir("odd"), "documents")
    ids = {r.doc_id for r in docs.collect()}
    got = corpus_pipeline.run(spark, data_dir("odd"))
    kept = [r.doc_id for r in got.collect()]
    assert len(kept) == len(set(kept)) and set(kept) <= ids and len(kept) > 0.7 * len(ids)
    assert got.where("not same_text").count() == 0


def test_language_and_token_stages_get_texts_in_small_batches(spark, monkeypatch):
    found = []
    monkeypatch.setattr(corpus_pipeline, "stored", lambda docs, name: found.append(
        (name, int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")))) or docs)
    docs = spark.createDataFrame([(1, "some words", "en"), (2, "einige Worte", "de")], "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.encode):
        stage(spark, docs, "")
    assert found == [("identified", 1 << 22), ("token-ids", 1 << 22)]
