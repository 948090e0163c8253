"""Each stage of the corpus pipeline on small made-up documents with nulls and copies, and what the stages hand on."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wikipulse.llm import storage


@pytest.fixture(scope="module")
def documents(spark, data_root):
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = [(-1, None, None, None, None), (-2, "", "en", "src1", 0), (-3, "123 456", None, None, 7), (-4, "\u0436\u0430\u0431\u0430 " * 50, None, "src1", 250)]
    return given.unionByName(spark.createDataFrame(odd, given.schema)).cache()


def test_documents_in_a_known_language_stay(spark, documents):
    stayed = {r[0] for r in corpus_pipeline.known_languages(spark, documents, "").select("doc_id").collect()}
    known = {r[0] for r in documents.where("lang is not null and length(text) > 200").select("doc_id").collect()}
    assert not stayed & {-1, -2, -3, -4} and len(known & stayed) > 0.95 * len(known)


def test_language_models_get_texts_in_small_batches(spark, documents, monkeypatch):
    limits = []

    def watched(df, label):
        limits.append(spark.conf.get(storage.BATCH_SETTING))
        return storage.saved(df, label)

    monkeypatch.setattr(corpus_pipeline, "saved", watched)
    corpus_pipeline.known_languages(spark, documents, "")
    assert limits == [str(storage.BATCH_BYTES)] != [spark.conf.get(storage.BATCH_SETTING)]


@pytest.mark.parametrize("stage", [corpus_pipeline.known_languages, corpus_pipeline.fresh_lines, corpus_pipeline.target_mix, corpus_pipeline.packed])
def test_stages_hand_out_whole_texts_in_small_batches(spark, documents, monkeypatch, stage):
    limit = 1 << 14
    monkeypatch.setattr(storage, "BATCH_BYTES", limit)
    folder, largest = tempfile.mkdtemp(prefix="wikipulse-batches-"), 4 * limit
    handed_over = type(documents).mapInArrow

    def watched(df, function, *args, **kwargs):
        def watch(batches):
            for batch in batches:
                if batch.nbytes > largest:
                    tempfile.mkstemp(dir=folder)
                yield batch

        return handed_over(df, lambda batches: function(watch(batches)), *args, **kwargs)

    monkeypatch.setattr(type(documents), "mapInArrow", watched)
    one_task = documents.coalesce(1)
    assert one_task.agg(F.sum(F.length("text"))).first()[0] > 2 * largest
    assert stage(spark, one_task, "").count() and not os.listdir(folder)


def test_one_document_of_each_group_stays(spark, documents):
    doubled = documents.unionByName(documents.where("doc_id >= 0").withColumn("doc_id", F.col("doc_id") + 1_000_000))
    stayed = corpus_pipeline.one_of_each_group(spark, doubled, "")
    assert stayed.columns == documents.columns and stayed.where("doc_id >= 1000000 and text rlike '[^ ]'").isEmpty()
    assert stayed.where("doc_id in (-1, -2, -3, -4)").count() == 4


def test_small_sources_gain_in_the_mix(spark, documents):
    text = "over the green river "
    rows = [(i, text * 50, "en", "big1" if i % 10 else "small1", 1000) for i in range(200)]
    given = spark.createDataFrame(rows, documents.schema)
    counts = dict(corpus_pipeline.target_mix(spark, given, "").groupBy("source").count().collect())
    assert counts["small1"] > 20 and counts["big1"] < 180 and abs(sum(counts.values()) - 200) <= 2


def test_all_stages_together(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.where("n <> end or n > 1024").isEmpty() and not sequences.isEmpty()
