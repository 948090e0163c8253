"""Packing documents into sequences of a fixed length with Martello-Toth reduction and best fit.

However many documents there are, only the number of pieces of each length matters for the plan, so the
whole corpus is packed by one plan over at most ``capacity`` counts.  Pieces then find their place by their
number among the pieces of their length.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wikipulse.llm.storage import saved
from wikipulse.llm.token_counts import read_ranks

#: How the byte-level vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's own marker, which follows its ranks.
MARKER = "<|endoftext|>"
END_OF_TEXT = 2
SALTS = 64
BATCH_TOKENS = 1 << 21


def pieces(documents: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document: ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a byte-level vocabulary without its suffix, of which both the ranks (.tiktoken) and the
    full tokenizer (.json) are needed.  Ids equal the full tokenizer's; the ranks give them several times faster, but
    not for hundreds of thousands of blanks in a row.  The marker for the end of a text, where a text holds it, is one id.

    A text's ids are followed by END_OF_TEXT, so an empty or null text is one piece of length 1.  Only longer
    documents are cut, into pieces of ``capacity``; what doesn't fill one is the first piece.
    """
    with open(f"{vocabulary}.json", encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast((read_ranks(f"{vocabulary}.tiktoken"), file.read()))

    def cut(batches):
        ranks, full = shared.value
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={MARKER: len(ranks)})

        def encode(text):
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern gives up on very long runs of blanks
                return Tokenizer.from_str(full).encode(text, add_special_tokens=False).ids

        def table():
            n, starts, lengths = map(np.concatenate, zip(*parts))
            owners = np.repeat(np.arange(len(docs)), [len(x[0]) for x in parts])
            return pa.RecordBatch.from_arrays([pa.array(docs).take(pa.array(owners)).cast(kind), pa.array(n), pa.array(starts), pa.array(lengths), pa.array(blobs, pa.binary())], NAMES)

        for batch in batches:
            kind, docs, parts, blobs, held = batch.column(0).type, [], [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), END_OF_TEXT).astype("<u4")
                first = len(ids) % capacity
                starts = np.r_[[0] if first else [], np.arange(first, len(ids), capacity)].astype(np.int64)
                lengths = np.diff(np.r_[starts, len(ids)])
                docs.append(doc)
                parts.append((np.arange(len(starts), dtype=np.int32), starts, lengths))
                blobs += [ids[a : a + n].tobytes() for a, n in zip(starts, lengths)]
                held += len(ids)
                if held > BATCH_TOKENS:
                    yield table()
                    docs, parts, blobs, held = [], [], [], 0
            if docs:
                yield table()

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(cut, f"doc_id {dict(rows.dtypes)['doc_id']}, piece int, start long, length long, ids binary")


NAMES = ["doc_id", "piece", "start", "length", "ids"]


@dataclass
class Plan:
    """Sequences by kind: the lengths in one, and how many there are of it."""

    capacity: int
    kinds: list[tuple[list[int], int]] = field(default_factory=list)

    def add(self, lengths: list[int], times: int) -> None:
        self.kinds.append((lengths, times))

    def places(self) -> dict[str, np.ndarray]:
        """For each length, runs of pieces by number: first number, first sequence, and offset."""
        used = np.zeros(self.capacity + 1, np.int64)
        rows, sequence = [], 0
        for lengths, times in self.kinds:
            offset = 0
            for length in lengths:
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            sequence += times
        columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
        return dict(zip(("length", "number", "sequence", "offset"), columns))


def reduce(counts: np.ndarray, plan: Plan) -> None:
    """Fix sequences that some best packing must be able to contain, taking their pieces from ``counts``.

    For the longest piece left, a set of partners dominates if whatever else could fill its room can be
    swapped for them: a partner that fills the room exactly; the longest partner where only one fits, or
    where no two together are longer; or a pair whose members are as long as those of any other pair.
    """
    capacity = plan.capacity
    lengths = np.arange(capacity + 1)
    for top in range(capacity, 0, -1):
        while counts[top]:
            room = capacity - top
            counts[top] -= 1
            chosen = partners(counts, lengths, room)
            counts[top] += 1
            if chosen is None:
                break
            need = np.bincount([top, *chosen], minlength=capacity + 1)
            times = int((counts[need > 0] // need[need > 0]).min())
            plan.add([top, *chosen], times)  # fewer pieces leave fewer alternatives, so the set stays dominant
            counts -= need * times


def partners(counts: np.ndarray, lengths: np.ndarray, room: int) -> list[int] | None:
    """Lengths that dominate whatever else fits ``room``; None if none is known to."""
    below = np.maximum.accumulate(np.where(counts > 0, lengths, 0))  # the longest piece up to each length
    first = int(below[room])
    if first in (0, room):
        return [first] if first else []
    small = np.flatnonzero(counts)[:3]
    small = np.repeat(small, np.minimum(counts[small], 3))[:3]
    if len(small) < 2 or small[:2].sum() > room:
        return [first]
    if len(small) == 3 and small.sum() <= room:
        return None
    longer = np.flatnonzero(counts[: room + 1])
    shorter = below[np.minimum(longer, room - longer)]
    shorter = np.where((shorter == longer) & (counts[longer] == 1), below[longer - 1], shorter)
    sums = np.where(shorter > 0, longer + shorter, 0)
    if sums.max() <= first:
        return [first]
    second = int(shorter[longer == first][0])
    return [first, second] if second and second >= shorter.max() else None


def best_fit(counts: np.ndarray, plan: Plan) -> None:
    """Put the remaining pieces, longest first, where they leave the least room; equal sequences move together."""
    open_kinds: dict[int, list[tuple[list[int], int]]] = {}
    rooms: list[int] = []  # in ascending order

    def keep(room: int, lengths: list[int], times: int) -> None:
        if room not in open_kinds:
            open_kinds[room] = []
            bisect.insort(rooms, room)
        open_kinds[room].append((lengths, times))

    for length in range(plan.capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fit = plan.capacity // length
                if left >= fit:
                    keep(plan.capacity - fit * length, [length] * fit, left // fit)
                if left % fit:
                    keep(plan.capacity - left % fit * length, [length] * (left % fit), 1)
                break
            room = rooms[at]
            lengths, times = open_kinds[room].pop()
            if not open_kinds[room]:
                del open_kinds[room], rooms[at]
            moved = min(left, times)
            keep(room - length, [*lengths, length], moved)
            if times > moved:
                keep(room, lengths, times - moved)
            left -= moved
        counts[length] = 0
    for kinds in open_kinds.values():
        for lengths, times in kinds:
            plan.add(lengths, times)


def plan_sequences(counts: np.ndarray, capacity: int) -> Plan:
    """A packing of ``counts[n]`` pieces of each length n into sequences of at most ``capacity``."""
    plan, counts = Plan(capacity), counts.copy()
    reduce(counts, plan)
    best_fit(counts, plan)
    return plan


def pack(parts: DataFrame, capacity: int = 1024) -> DataFrame:
    """``parts`` (with doc_id, piece and length) plus sequence_id and offset, gapless from 0 in each sequence.

    All other columns are carried along, and stay out of Python.  Pieces of a length are numbered in SALTS groups, so a length
    that a third of all pieces share is spread over many tasks.  Lengths must lie between 1 and ``capacity``.
    """
    salted = saved(parts.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")), "pieces")
    sizes = salted.groupBy("length", "salt").count().toArrow()
    groups = np.zeros((capacity + 1, SALTS), np.int64)
    groups[sizes["length"].to_numpy(), sizes["salt"].to_numpy()] = sizes["count"].to_numpy()
    before = np.cumsum(groups, 1) - groups
    places = plan_sequences(groups.sum(1), capacity).places()
    shared = parts.sparkSession.sparkContext.broadcast((before, places, places["length"] << 40 | places["number"]))
    numbered = salted.selectExpr("*", "row_number() over (partition by length, salt order by doc_id, piece) - 1L number")

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, salt: pa.Array, number: pa.Array) -> pa.Array:
        before, places, keys = shared.value
        length, salt, number = (x.to_numpy() for x in (length, salt, number))
        number = number + before[length, salt]
        at = np.searchsorted(keys, length << 40 | number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(places["sequence"][at] + number - places["number"][at]), pa.array(places["offset"][at])], ["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", "salt", "number"))
    return placed.select(*parts.columns, "_place.sequence_id", "_place.offset")
