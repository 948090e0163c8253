"""Exact duplicates of documents, looked up in an index of all texts of earlier deliveries.

The index splits the digests of known texts into buckets, each with a minimal perfect hash: a function, a few bits
a text, that gives every known digest a slot of its own.  A slot holds the full digest and which document stands for
the text.  A digest that isn't known gets some slot too, so its bytes are compared with those stored there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.storage import saved
from wikipulse.llm.words import mix

BUCKET_TEXTS = 1 << 15
SPACE = " \t\n\v\f\r"


def fingerprints(documents: DataFrame, *others: Column) -> DataFrame:
    """(doc_id, length, digest) of every row: code points of the text, SHA-256 of it without ASCII white space."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(*others, "doc_id", F.length(text).alias("length"), F.unhex(F.sha2(F.translate(text, SPACE, ""), 256)).alias("digest"))


def distinct_texts(rows: DataFrame) -> DataFrame:
    """(digest, best, copies) of each text: ``best`` orders rows by length, longest first, then by smallest id (null first)."""
    best = F.struct((-F.col("length")).alias("shortness"), "doc_id")
    return rows.groupBy("digest").agg(F.min(best).alias("best"), F.count("*").alias("copies"))


def _parts(digests: pa.Array) -> np.ndarray:
    """The four 64-bit words of each digest."""
    joined = b"".join(digests.to_pylist())
    return np.frombuffer(joined, np.uint64).reshape(-1, 4)


def _place(parts: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(parts[:, 1] + parts[:, 2] * np.uint64(level)) % np.uint64(size)).astype(np.int64)


def perfect_hash(parts: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes and bits of the levels: a digest's bit is set on the first level where no other one shares its place."""
    sizes, bits = [], []
    while len(parts):
        size = 2 * len(parts)
        place = _place(parts, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        parts = parts[~alone[place]]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


def slots(parts: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of every digest: the number of set bits before its own; -1 where no level has one."""
    before = np.cumsum(bits) - bits
    out, left, start = np.full(len(parts), -1), np.arange(len(parts)), 0
    for level, size in enumerate(sizes):
        place = start + _place(parts[left], level, size)
        found = bits[place]
        out[left[found]] = before[place[found]]
        left, start = left[~found], start + size
    return out


def build_index(texts: DataFrame) -> DataFrame:
    """An index of distinct texts, one row a bucket: (bucket, of, sizes, bits, slots).

    The number of buckets, ``of``, follows the number of texts, so a bucket has a few megabytes however many there are.
    """
    buckets = 1 + texts.count() // BUCKET_TEXTS
    kind = texts.schema.simpleString()

    def build(table):
        sizes, bits = perfect_hash(_parts(table["digest"]))
        order = np.argsort(slots(_parts(table["digest"]), sizes, bits))
        rows = table.select(["digest", "best", "copies"]).take(order).to_struct_array().combine_chunks()
        lists = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
        row = [table["bucket"][:1].combine_chunks(), pa.array([buckets], pa.int32()), pa.array([sizes], pa.list_(pa.int32())), pa.array([np.packbits(bits).tobytes()], pa.binary()), lists]
        return pa.Table.from_arrays(row, ["bucket", "of", "sizes", "bits", "slots"])

    placed = texts.select("digest", "best", "copies", _bucket(buckets).alias("bucket"))
    return placed.groupBy("bucket").applyInArrow(build, f"bucket int, of int, sizes array<int>, bits binary, slots array<{kind}>")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def look_up(index: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts of the index and new ones together: (digest, best, copies), each once.

    Texts that the index knows are counted in their slot, whose locator moves if a new document goes before the old one;
    the others stand for themselves.
    """
    columns = ["digest", "best", "copies"]

    def match(known, new):
        parts, new = _parts(new["digest"]), new.select(columns)
        old, at = new.slice(0, 0), np.full(len(parts), -1)
        if known.num_rows:
            old = pa.Table.from_struct_array(known["slots"].combine_chunks().flatten())
            sizes = known["sizes"][0].as_py()
            bits = np.unpackbits(np.frombuffer(known["bits"][0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
            at = slots(parts, sizes, bits)
            at[~(_parts(old["digest"])[at] == parts).all(1)] = -1
        fresh = np.flatnonzero(at < 0)
        beside = np.full(old.num_rows + len(fresh), -1)
        beside[at[at >= 0]] = np.flatnonzero(at >= 0)
        beside[old.num_rows :] = fresh
        slot = np.arange(len(beside))
        halves = old.take(pa.array(slot, mask=slot >= old.num_rows)), new.take(pa.array(beside, mask=beside < 0))
        return pa.Table.from_arrays([x for half in halves for x in half.columns], [f"{when}_{c}" for when in ("old", "new") for c in columns])

    buckets = index.agg(F.max("of")).first()[0] or 1
    schema = ", ".join(f"{when}_{c} {kind}" for when in ("old", "new") for c, kind in texts.select(columns).dtypes)
    placed = texts.select(*columns, _bucket(buckets).alias("bucket"))
    both = index.groupBy("bucket").cogroup(placed.groupBy("bucket")).applyInArrow(match, schema)
    return both.select(
        F.coalesce("old_digest", "new_digest").alias("digest"), F.least("old_best", "new_best").alias("best"),
        F.expr("coalesce(old_copies, 0) + coalesce(new_copies, 0)").alias("copies"),
    )


def deduplicate(documents: DataFrame, delivered: Column) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are the same without ASCII white space; a null text is empty.  Of equal texts the longest
    stays, then the one with the smallest doc_id (null first); rows repeated under that id are all marked as kept.
    Documents for which ``delivered`` is true were there before: their texts are indexed, and those of the other
    documents are looked up.  How they are divided doesn't change the result.
    """
    rows = saved(fingerprints(documents, F.coalesce(delivered, F.lit(False)).alias("old")), "fingerprints")
    index = saved(build_index(saved(distinct_texts(rows.where("old")), "known-texts")), "text-index")
    groups = look_up(index, distinct_texts(rows.where("not old")))
    return rows.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
