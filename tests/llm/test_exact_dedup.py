"""Exact duplicates: the same result however documents are delivered, on small made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from wikipulse.llm import exact_dedup

TEXTS = ["a b c", "abc", None, "", " \t\n\v\f\r", "ABC", "a bc", "a  b  c", "x" * 100_000, "x" * 100_000 + "\n", "é", "abc", "\U0001f600 b", "\U0001f600b"]
SCHEMA = "doc_id long, text string, length string, digest int, best string, old int"


def plain(rows):
    groups: dict = {}
    for doc, text in rows:
        key = (text or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r")))
        groups.setdefault(hashlib.sha256(key.encode()).hexdigest(), []).append((-len(text or ""), doc))
    return {(doc, min(own)[1], len(own), doc == min(own)[1], key) for key, own in groups.items() for _, doc in own}


def test_result_does_not_depend_on_the_delivery(spark):
    rows = list(enumerate(TEXTS)) + [(100 + i, f"text {i % 60}") for i in range(200)]
    table = spark.createDataFrame([(*r, "clash", 1, "clash", 1) for r in rows], SCHEMA)
    for delivered in (F.lit(True), F.lit(False), F.col("doc_id") % 2 == 0, F.lit(None).cast("boolean")):
        assert set(map(tuple, exact_dedup.deduplicate(table, delivered).collect())) == plain(rows)


def test_repeated_and_missing_ids(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "b")], "doc_id long, text string")
    got = sorted(exact_dedup.deduplicate(table, F.col("doc_id") == 1).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert list(map(tuple, got)) == [(1, 1, 2, True), (1, 1, 2, True), (2, None, 2, False), (None, None, 2, True)]
    assert exact_dedup.deduplicate(table.limit(0), F.lit(True)).count() == 0


def test_every_known_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(3).integers(0, 2**64, (20_000, 4), np.uint64)
    sizes, bits = exact_dedup.perfect_hash(digests)
    assert sorted(exact_dedup.slots(digests, sizes, bits)) == list(range(20_000)) and len(bits) < 5 * len(digests)
