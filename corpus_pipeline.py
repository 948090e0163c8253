"""The corpus pipeline: from raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, folder) and returns a table; ``run`` writes it to the cluster's shared
folder and hands it to the next stage.  All stages but the last return the columns of ``documents``.  Whole texts
reach Python functions in small batches in every stage, so what a stage needs them for is done before it returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.llm import language_id, line_dedup, mixing, ngram_jaccard, packing, token_counts
from wikipulse.llm.jobs import public_vocabulary, source_levels
from wikipulse.llm.storage import dense_files, saved, small_batches


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text one of the languages' models accepts."""
    with small_batches(spark), dense_files(spark):
        models = language_id.train(docs)
        return saved(language_id.identify(docs, models).where("accepted").select(docs.columns), "known-languages")


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; n_chars follows the text."""
    cleaned = line_dedup.deduplicate_lines(docs).select(docs.columns)
    with small_batches(spark), dense_files(spark):
        return saved(cleaned.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])), "fresh-lines")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; those without an id all stay."""
    groups = ngram_jaccard.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id is null"))


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen, some for a second epoch, so that small sources weigh more than their share of the tokens."""
    with small_batches(spark), dense_files(spark):
        sized = saved(token_counts.with_token_counts(docs, public_vocabulary(), "_tokens"), "sized-documents")
    return mixing.mix(sized, source_levels(), tokens=F.col("_tokens")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of 1024 tokens."""
    with small_batches(spark), dense_files(spark):
        return packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", fresh_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources", target_mix),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the result is the last stage's table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
