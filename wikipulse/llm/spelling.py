"""Spelling variants: words one letter away from a much more frequent word.

Two words that differ by one letter agree in their first or in their last half, so words are compared in blocks that
share a half.  A block's words are columns of bits: for each position and letter, which of them have it there.  All
words of the block walk through these bits letter by letter, 64 candidates at a time, with the candidates matched so
far without an error and those matched with one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.storage import saved

LETTERS = "[A-Za-z\u00C0-\u00FF]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK_WORDS = 4096


def words(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in the texts, with A to Z in lower case; a null text has none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(LETTERS), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    counts = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def blocks(vocabulary: DataFrame, size: int) -> DataFrame:
    """Words with the blocks they are compared in: (half, letters, slot, low, high, part, word, n).

    ``letters`` is the length of the shorter word of a pair, so each word stands in blocks for its own length and for
    one less.  Halves are dealt over slots; a slot with over ``size`` words is cut into parts, and each pair of parts,
    (``low``, ``high``), is a block of its own: no block has more than about twice ``size`` words.
    """
    n = F.length("word")
    half = F.expr("if(side = 'first', left(word, cast(letters / 2 as int)), right(word, cast(letters / 2 as int)))")
    slots = 1 + vocabulary.count() // size
    placed = vocabulary.select("word", "n", F.explode(F.array(n, n - 1)).alias("letters"))
    placed = placed.select("*", F.explode(F.array(F.lit("first"), F.lit("last"))).alias("side")).withColumn("slot", F.pmod(F.xxhash64(half), F.lit(slots)))
    place = ["side", "letters", "slot"]
    parts = placed.groupBy(place).agg((F.count("*") / size).cast("int").alias("last_part"))
    dealt = placed.join(parts, place).withColumn("part", F.pmod(F.xxhash64("word", F.lit(1)), F.col("last_part") + 1).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), "last_part")))
    return dealt.select(*place, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")


def columns_of_bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words, the first flag in the lowest bit."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view("<u8")


def near_words(words: list[str], letters: int, first_half: bool, part: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of words one error away, and the place of the first of them (-1: none).

    Only pairs whose shorter word has ``letters`` letters count, and of those the pairs that agree in the first half
    (``first_half``), or those that don't; with ``across`` only pairs of different parts.
    """
    lengths = np.array([len(w) for w in words])
    codes = np.array(words, f"U{letters + 3}").view(np.uint32).reshape(len(words), -1)
    alphabet, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(len(words), -1)

    def having(i: int) -> np.ndarray:
        """For every word as a query: the words with its i-th letter at position ``at``, for the three shifts."""
        return columns_of_bits(codes[:, i] == np.arange(len(alphabet))[:, None])

    whole = columns_of_bits(np.ones((1, len(words)), bool))
    exact = np.repeat(whole, len(words), 0)  # matched without an error
    replaced, dropped, added = (np.zeros_like(exact) for _ in range(3))  # matched with one
    before, here, after = np.zeros((len(alphabet), whole.shape[1]), np.uint64), having(0), having(1)
    agree = exact
    for i in range(letters + 1):
        own = codes[:, i]
        live = (i < lengths)[:, None]
        step = replaced & here[own] | exact, dropped & before[own] | exact, (added | exact) & after[own], exact & here[own]
        replaced, dropped, added, exact = (np.where(live, new, old) for new, old in zip(step, (replaced, dropped, added, exact)))
        if i + 1 == letters // 2:
            agree = exact
        before, here, after = here, after, having(i + 2)
    short, long = columns_of_bits(np.stack([lengths == letters, lengths == letters + 1]))
    is_short = (lengths == letters)[:, None]
    found = np.where(is_short, replaced & ~exact & short | (added | exact) & long, dropped & short)
    found &= agree if first_half else ~agree
    if across:
        found &= columns_of_bits(part[:, None] != part)
    at = (found != 0).argmax(1)
    lowest = found[np.arange(len(words)), at]
    place = at * 64 + np.bitwise_count((lowest & -lowest) - np.uint64(1)).astype(int)
    return np.bitwise_count(found).sum(1, dtype=np.int64), np.where(lowest > 0, place, -1)


def neighbours(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n_near, near, near_n) of the words with others one error away; ``near`` is the most frequent of these."""

    def compare(key, table):
        side, letters, _, low, high = (x.as_py() for x in key)
        table = table.sort_by([("n", "descending"), ("word", "ascending")])
        count, best = near_words(table["word"].to_pylist(), letters, side == "first", table["part"].to_numpy(), low < high)
        found = pa.array(np.flatnonzero(count))
        near = table.take(pa.array(best[count > 0]))
        return pa.Table.from_arrays([table["word"].take(found), pa.array(count[count > 0]), near["word"], near["n"]], ["word", "n_near", "near", "near_n"])

    blocked = blocks(vocabulary, block_words).groupBy("side", "letters", "slot", "low", "high")
    found = blocked.applyInArrow(compare, "word string, n_near long, near string, near_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    return best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def variants(vocabulary: DataFrame, times: int = 5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per word of ``vocabulary(word, n)``: word, form, root, n, n_near, form_n.

    Words are near if one inserted, deleted or replaced letter turns one into the other.  A word's form is its most
    frequent near word (ties: the first in code-point order) if that is at least ``times`` as frequent; the root is
    the last form reached from it, or the word itself.
    """
    vocabulary = saved(vocabulary, "vocabulary")
    near = vocabulary.join(neighbours(vocabulary, block_words), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    forms = saved(near.select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"),
    ), "forms")
    return forms.join(roots(forms.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(links: DataFrame) -> DataFrame:
    """Links (word, root) followed to their ends; each turn doubles how far they reach."""
    while True:
        links = saved(links, "roots")
        further = links.join(links.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.where("next is not null").isEmpty():
            return links
        links = further.select("word", F.coalesce("next", "root").alias("root"))
