"""Spelling variants against plain edit distances, on small made-up words."""

import numpy as np
import pytest

from wikipulse.llm import spelling


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts):
    form, out = {}, {}
    for word, n in counts.items():
        close = sorted((-counts[w], w) for w in counts if near(word, w))
        best = close[0] if close and -close[0][0] >= 5 * n else (None, None)
        form[word] = best[1]
        out[word] = [best[1], None, n, len(close), best[0] and -best[0]]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word][1] = root
    return {word: tuple(row) for word, row in out.items()}


@pytest.mark.parametrize("size", [4096, 20])
def test_variants_equal_plain_distances(spark, size):
    rng = np.random.default_rng(size)
    words = {"".join(rng.choice(list("abé"), rng.integers(2, 10))) for _ in range(500)}
    counts = {w: int(5 ** rng.integers(0, 9)) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r[0]: tuple(r[1:]) for r in spelling.variants(table, block_words=size).collect()} == plain(counts)


def test_words_and_their_counts(spark):
    rows = [(1, "Garden GARDEN, garden-garden"), (2, None), (3, ""), (4, "gardenÉ gardeńx ÉTUDES1études"), (None, "garden")]
    words = spelling.words(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, word string"))
    assert sorted(r.word for r in words.collect()) == sorted([*["garden"] * 6, "gardenÉ", "x", "Études", "études"])
    assert list(map(tuple, spelling.vocabulary(words).collect())) == [("garden", 6)]
    assert spelling.variants(spelling.vocabulary(words.limit(0))).count() == 0
