"""Token counts by greedy longest match, in one pass over the bytes of each word.

The vocabulary's trie has failure links: when a byte doesn't continue the current match, the link
leads to what remains after the longest pieces are cut off, and a count stored beside it tells how
many pieces those were.  No byte is read twice and no piece is ever built.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from wikipulse.llm.words import words

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
CACHED_WORDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and ids of a rank file: a piece in base64 and its id on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in file if line.strip())}


class LongestMatch:
    """Counts the pieces of words; pieces that begin a word start with a space in ``vocabulary``."""

    def __init__(self, vocabulary):
        self.next: dict[int, int] = {}
        self.fail, self.popped, whole = [-1], [0], [False]
        levels: list[list[tuple[int, int, int]]] = []
        for piece in vocabulary:
            node = 0
            for depth, byte in enumerate(piece):
                key = node << 8 | byte
                if key not in self.next:
                    self.next[key] = len(whole)
                    whole.append(False)
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append((self.next[key], node, byte))
                node = self.next[key]
            whole[node] = bool(piece)
        self.fail = [-1] * len(whole)
        self.popped = [0] * len(whole)
        for node, parent, byte in (x for level in levels for x in level):
            if whole[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            at, count = self.fail[parent], self.popped[parent]
            while at >= 0 and at << 8 | byte not in self.next:
                at, count = self.fail[at], count + self.popped[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.next[at << 8 | byte], count

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell counts as one unknown piece."""
        follow, fail, popped = self.next, self.fail, self.popped
        node, count = 0, 0
        for byte in b" " + word:
            while (step := follow.get(node << 8 | byte)) is None:
                count += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step
        while node > 0:
            count += popped[node]
            node = fail[node]
        return count if node == 0 else 1


def token_counts(documents: DataFrame, vocabulary) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text; null and empty texts have none.

    Words are runs of anything but ASCII white space.  Rows come back as they came, repeated or not.
    """
    automaton = documents.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    def count(batches):
        pieces, known = automaton.value.count, {}
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = total = 0
                for found in WORD.finditer(text or b""):
                    word = found[0]
                    words += 1
                    n = known.get(word)
                    if n is None:
                        n = pieces(word)
                        if len(word) <= 32:
                            if len(known) >= CACHED_WORDS:
                                known.clear()
                            known[word] = n
                    total += n
                n_words.append(words)
                n_tokens.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(count, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_tokens long")


def with_token_counts(documents: DataFrame, vocabulary, column: str = "n_tokens") -> DataFrame:
    """``documents`` with the tokens of each whole text in ``column``, which replaces one of that name.

    Counts are those of :func:`token_counts`; a word is counted once for all its places in a few megabytes of text.
    """
    documents = documents.drop(column)
    automaton = documents.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))
    at = documents.columns.index("text")

    def count(batches):
        known: dict[int, int] = {}
        for batch in batches:
            totals = [np.zeros(0)]
            for part in words(batch.column(at)):
                codes, first, place = np.unique(part.hash, return_index=True, return_inverse=True)
                if len(known) > CACHED_WORDS:
                    known.clear()
                sizes = np.zeros(len(codes))
                for k, (code, i) in enumerate(zip(codes.tolist(), first)):
                    if code not in known:
                        known[code] = automaton.value.count(part.data[part.start[i] : part.end[i]].tobytes())
                    sizes[k] = known[code]
                totals.append(np.bincount(part.row, sizes[place], part.rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(totals).astype(np.int64))], [*batch.schema.names, column])

    return documents.mapInArrow(count, StructType([*documents.schema, StructField(column, LongType())]))
