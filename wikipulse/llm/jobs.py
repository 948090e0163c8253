"""Each operator applied to a folder of tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.llm import embedding_dedup, exact_dedup, language_id, line_dedup, mixing, ngram_jaccard, packing, quality_rules, secrets, token_counts, toxicity
from wikipulse.llm.storage import saved

TOXICITY_TRAIN_ROWS = 40_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def public_vocabulary() -> dict[bytes, int]:
    """Pieces and ids of the byte-level vocabulary in TOKENIZER_DIR."""
    return token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_jaccard.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth of all documents."""
    documents = _table(spark, folder, "documents")
    known = _table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    weights = toxicity.train(toxicity.labelled_sample(documents, known, "toxic", TOXICITY_TRAIN_ROWS))
    scored = toxicity.toxicity(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_count_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document under a public byte-level vocabulary."""
    return token_counts.token_counts(_table(spark, folder, "documents"), public_vocabulary())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether rules and repeated lines leave enough of it."""
    return quality_rules.quality(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside the held-out third."""
    documents = _table(spark, folder, "documents")
    models = language_id.train(documents.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify(documents.select("doc_id", "text"), models)
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def source_levels() -> dict:
    """The tree that documents are mixed by: a source's family (its name without the number), language, source."""
    return {"domain": F.regexp_extract("source", "^[^0-9]*", 0), "lang": F.col("lang"), "source": F.col("source")}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that sources come close to their target weights in tokens, with the epoch of each copy."""
    sized = token_counts.with_token_counts(_table(spark, folder, "documents").select("doc_id", "lang", "source", "text"), public_vocabulary())
    return mixing.mix(saved(sized.drop("text"), "sized-documents"), source_levels(), tokens=F.col("n_tokens"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    parts = packing.pieces(_table(spark, folder, "documents"), vocabulary)
    return packing.pack(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each fixed kind, a digest of their places, and all spans."""
    documents = _table(spark, folder, "documents")
    found = secrets.find_secrets(documents.select("doc_id", "text"), secrets.train(secrets.samples(documents)))
    kinds = {f"n_{name}": F.expr(f"cast(size(filter(base, s -> s.kind = {k})) as long)") for k, name in enumerate(secrets.PATTERNS)}
    every = F.array_sort(F.concat("base", "added"))
    return found.select(
        "doc_id", *(c.alias(name) for name, c in kinds.items()),
        F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"), secrets.listed(every).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier line of any document within two edits."""
    return line_dedup.deduplicate_lines(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text; half of the documents are taken as an earlier delivery, the rest as new."""
    return exact_dedup.deduplicate(_table(spark, folder, "documents"), F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
