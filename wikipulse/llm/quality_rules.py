"""Quality rules: counts within each text, and lines that too many documents of a host repeat."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.storage import saved
from wikipulse.llm.words import grams, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice among the text's words."""
    windows = grams(codes, 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    return len(np.unique(np.concatenate([at, at + 1, at + 2])))


def line_code(line: str) -> tuple[int | None, int]:
    """Hash of a line without regard to case, spacing and the value of digits (None without a word), and its words."""
    parts = line.lower().translate(_DIGITS).encode().split()  # bytes split at ASCII white space alone
    return xxhash.xxh64_intdigest(b" ".join(parts)) - (1 << 63) if parts else None, len(parts)


_DIGITS = {ord(c): "0" for c in "123456789"}


def measure(batches):
    """Counts of each text, with the code and the number of words of each of its lines."""
    for batch in batches:
        texts = [x or "" for x in batch.column(batch.num_columns - 1).to_pylist()]
        repeats, n_words = [], []
        for part in words(batch.column(batch.num_columns - 1)):
            edges = part.edges
            n_words += np.diff(edges).tolist()
            repeats += [repeated_words(part.hash[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        chars, symbols, again, codes, sizes = [], [], [], [], []
        for text in texts:
            lines = text.split("\n")
            chars.append(len(text) - sum(map(text.count, " \t\n\v\f\r")))
            symbols.append(sum(map(text.count, "#*$%&|<>")))
            full = [x for x in lines if x.strip(" \t\n\v\f\r")]
            again.append(len(full) - len(set(full)))
            found = [line_code(x) for x in lines]
            codes.append([code for code, _ in found])
            sizes.append([size for _, size in found])
        columns = [n_words, chars, symbols, again, repeats]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(x, pa.int64()) for x in columns), pa.array(codes, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32()))],
            [*batch.schema.names[:-1], *COUNTS, "line_codes", "line_words"],
        )


def quality(documents: DataFrame, host: str = "source", max_documents: int = 20, max_removed: float = 0.5) -> DataFrame:
    """One row per document: doc_id, the counts of its text, ``common_lines``, and the verdicts.

    A line is common if more than ``max_documents`` distinct documents of its host hold it; copies of one
    text count as one document, since copies are for deduplication to judge.  ``common_lines`` are their
    numbers in the text, for :func:`without_lines`.  ``base_failed`` is true for under 50 words or over
    half of them in repeated three-word windows.  ``kept`` is false if that failed, or if the common lines
    hold more than ``max_removed`` of the text's words.  A null text has no words; documents with a null
    host count as one host.  Repeated rows come back as often as they came.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("copy"), "text")
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, host string, copy long, " + ", ".join(f"{c} long" for c in COUNTS)
    measured = rows.mapInArrow(measure, f"{schema}, line_codes array<long>, line_words array<int>")
    measured = saved(measured.withColumn("row", F.monotonically_increasing_id()), "measured")
    lines = measured.select("row", "host", "copy", F.posexplode(F.arrays_zip("line_codes", "line_words")).alias("line", "found"))
    lines = lines.select("row", "host", "copy", "line", F.col("found.line_codes").alias("code"), F.col("found.line_words").alias("size")).where("code is not null")
    common = lines.groupBy("host", "code").agg(F.countDistinct("copy").alias("n")).where(F.col("n") > max_documents)
    removed = lines.drop("copy").join(common.drop("n"), ["host", "code"]).groupBy("row")
    removed = removed.agg(F.sum("size").alias("removed_words"), F.array_sort(F.collect_list("line")).alias("common_lines"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    out = measured.drop("line_codes", "line_words").join(removed, "row", "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    return out.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("removed_words") <= max_removed * F.col("n_words"))).alias("kept"),
        "removed_words", F.coalesce("common_lines", F.array().cast("array<int>")).alias("common_lines"),
    )


def without_lines(text: Column, common_lines: Column) -> Column:
    """A text without the lines of the given numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(common_lines, i)), "\n")
