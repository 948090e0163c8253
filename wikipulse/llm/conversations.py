"""Repair of conversations: the cheapest edits after which user and assistant take turns, and a log of them.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn.
Edits are written as letters, one each: K keeps a turn, R gives it another role, D deletes it, I inserts an empty one.
Of equally cheap repairs the one whose letters come first in the alphabet is chosen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wikipulse.llm.storage import saved

SPACE = " \t\n\v\f\r"
EDITS = "DIKR"
ROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 3, 4, 3, 3
#: What the last turn so far is; these are also the initials that a turn's role can have, OTHER for any other one.
START = OTHER = 0
SYSTEM, USER, ASSISTANT = 1, 2, 3
FOLLOWS = (USER, USER, ASSISTANT, USER)
SOUND, CUT, BLANK, REPEATED = range(4)
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)


def number_turns(conversations: DataFrame) -> DataFrame:
    """(row, conv_id, turn, role, text) with a number for every row; null roles and texts are empty."""
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return saved(rows.withColumn("row", F.monotonically_increasing_id()), "turns")


def faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, row, initial, fault) in the order of each conversation, all of it in one partition.

    Turns are ordered by number (null first), then by role and text.  A turn is blank, or else repeated if an earlier one
    has its role and text, or else cut if it doesn't end in a full stop, question or exclamation mark.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = turns.select("conv_id", "turn", "row", "role", F.left("text", F.lit(64)).alias("head"), F.md5("text").alias("code"), last.alias("last"))
    same = Window.partitionBy("conv_id", "role", "code").orderBy("turn", "row")
    initial = F.expr("array_position(array('s', 'u', 'a'), left(role, 1))").cast("tinyint")
    fault = F.when(F.col("last") == "", BLANK).when(F.col("nth") > 1, REPEATED).when(F.col("last").isin(".", "!", "?"), SOUND).otherwise(CUT)
    counted = rows.repartition("conv_id").withColumn("nth", F.row_number().over(same))
    ordered = counted.sortWithinPartitions("conv_id", "turn", "role", "head", "code", "row")
    return ordered.select("conv_id", "turn", "row", initial.alias("initial"), fault.cast("tinyint").alias("fault"))


@lru_cache(maxsize=None)
def step(initial: int, fault: int, ahead: tuple) -> tuple[int, tuple, tuple, tuple]:
    """From the costs that remain after a turn, those before it: their least, the rest above that, and the edits.

    There is an edit for each state before the turn: the cheapest, of equally cheap ones the first in the alphabet.  No
    state has two edits with one letter, so it begins the state's least log.  Edits are given as their numbers in EDITS
    and the states they lead to, plus four if they use up the turn.
    """
    options: list[dict] = []
    for state, following in enumerate(FOLLOWS):
        options.append({"D": (DELETE_COST + ahead[state], 4 + state)})
        if fault < BLANK:
            extra = CUT_COST * (fault == CUT)
            options[state]["R"] = (ROLE_COST + extra + ahead[following], 4 + following)
            if initial == following or (state, initial) == (START, SYSTEM):
                options[state]["K"] = (extra + ahead[initial], 4 + initial)
    for state in (USER, ASSISTANT, START, SYSTEM):  # the first two can insert each other, the others only a user
        options[state]["I"] = (INSERT_COST + min(options[FOLLOWS[state]].values())[0], FOLLOWS[state])
    costs = [min(o.values())[0] for o in options]
    chosen = [min((letter, to) for letter, (x, to) in o.items() if x == cost) for o, cost in zip(options, costs)]
    return min(costs), tuple(x - min(costs) for x in costs), tuple(EDITS.index(x) for x, _ in chosen), tuple(to for _, to in chosen)


def least_logs(initials: np.ndarray, flaws: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Edits of the conversations that begin at ``starts``: the cost of each conversation, then for every edit its
    conversation, letter, turn (-1: an inserted one) and the state after it.

    Costs are found from the last turn to the first.  The edits are then followed through pointers that double their
    reach each time, for all conversations at once.
    """
    ends = np.r_[starts[1:], len(initials)]
    cost, letters, heads = np.zeros(len(starts), np.int64), [], []
    for number in range(len(starts) - 1, -1, -1):
        ahead = AT_END
        letters.append((-1, 1, 1, -1))  # after the last turn, only insertions are left
        heads.append((START, USER, ASSISTANT, ASSISTANT))
        for i in range(ends[number] - 1, starts[number] - 1, -1):
            least, ahead, chosen, to = step(int(initials[i]), int(flaws[i]), ahead)
            cost[number] += least
            letters.append(chosen)
            heads.append(to)
        cost[number] += ahead[START]
    letter = np.array(letters[::-1], np.int8).reshape(-1)
    after = (np.array(heads[::-1]) + 4 * np.arange(len(heads))[:, None]).reshape(-1)
    owner, place, node = np.arange(len(starts)), np.zeros(len(starts), np.int64), 4 * (starts + np.arange(len(starts)))
    jump, reach = after, 1
    while True:
        further = jump[node]
        live = letter[further] >= 0
        if not live.any():
            break
        owner, place, node = (np.concatenate(x) for x in ((owner, owner[live]), (place, place[live] + reach), (node, further[live])))
        jump, reach = jump[jump], 2 * reach
    order = np.lexsort((place, owner))
    owner, node = owner[order], node[order]
    return cost, owner, letter[node], np.where(after[node] // 4 > node // 4, node // 4 - owner, -1), after[node] % 4


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted turns in tables that split no conversation, with the places where conversations start."""

    def borders(column) -> np.ndarray:
        codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        return np.flatnonzero(codes[1:] != codes[:-1]) + 1

    def table(parts):
        whole = pa.Table.from_batches(parts).combine_chunks()
        return whole, np.r_[0, borders(whole["conv_id"].chunk(0))]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = borders(batch["conv_id"])
        if held and held[-1]["conv_id"][-1].as_py() != batch["conv_id"][0].as_py():
            yield table(held)
            held = []
        if len(cuts):
            yield table([*held, batch.slice(0, cuts[-1])])
            held, batch = [], batch.slice(cuts[-1])
        held.append(batch)
    if held:
        yield table(held)


def _logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_conversations(batches):
        initial, fault = (table[c].to_numpy() for c in ("initial", "fault"))
        known, turn = table["turn"].is_valid().to_numpy(), table["turn"].fill_null(0).to_numpy().astype(np.int64)
        first = np.isin(np.arange(len(turn)), starts)
        fresh = known & (first | (turn != np.r_[0, turn[:-1]]) | ~np.r_[False, known[:-1]])
        lows = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), starts)
        last = np.r_[starts[1:], len(turn)] - 1
        gaps = np.where(known[last], turn[last] - lows + 1 - np.add.reduceat(fresh.astype(np.int64), starts), 0)
        legal = np.isin(4 * np.r_[0, initial[:-1]] + initial, [4 * a + b for a, b in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))])
        counts = [np.add.reduceat(x.astype(np.int64), starts) for x in (fault == BLANK, fault == REPEATED, fault == CUT, ~legal & ~first)]

        cost, owner, letter, at, state = least_logs(initial, fault, starts)
        bounds = np.searchsorted(owner, np.arange(len(starts) + 1)).astype(np.int32)
        log = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.frombuffer(EDITS.encode(), np.uint8)[letter]))
        stay = letter != EDITS.index("D")
        keeps = letter[stay] == EDITS.index("K")
        roles = pa.array(["", "", "user", "assistant"]).take(pa.array(state[stay], mask=keeps))
        rows = table["row"].combine_chunks().take(pa.array(at[stay], mask=at[stay] < 0))
        turns = pa.StructArray.from_arrays([roles, rows], ["role", "row"])
        turns = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[stay], np.arange(len(starts) + 1)), pa.int32()), turns)
        ids = table["conv_id"].combine_chunks().take(pa.array(starts))
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (gaps, *counts, cost)), log, turns], LOG_COLUMNS)


LOG_COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]


def repair_logs(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`number_turns`: its faults, the cost of its repair, and the repair.

    ``gaps`` counts numbers missing between the first and the last turn, ``illegal`` neighbours whose roles can't follow
    each other.  ``audit`` has a letter for every edit, ``turns`` a (role, row) for every turn afterwards: without a role
    it keeps its own, without a row it is inserted and empty.  A task holds a few dozen bytes for each turn of a
    conversation, never its texts.
    """
    kind = dict(turns.dtypes)["conv_id"]
    counts = ", ".join(f"{c} long" for c in LOG_COLUMNS[1:7])
    return faults(turns).mapInArrow(_logs, f"conv_id {kind}, {counts}, audit string, turns array<struct<role string, row long>>")


def repaired_turns(turns: DataFrame, logs: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of every turn after the repair, numbered from 0."""
    placed = logs.select("conv_id", F.posexplode("turns").alias("place", "new")).select("conv_id", "place", "new.row", F.col("new.role").alias("new_role"))
    texts = turns.select("row", "role", "text")
    return placed.join(texts, "row", "left").select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``; long ones are hashed turn by turn."""

    def digest(batches):
        owner, state = None, None
        for batch in batches:
            ids, sums = [], []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state and conversation == owner:
                    state.update(b"\n")
                else:
                    if state:
                        ids.append(owner)
                        sums.append(state.hexdigest())
                    owner, state = conversation, hashlib.sha256()
                state.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums, pa.string())], ["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([owner], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    kind = to_arrow_type(turns.schema["conv_id"].dataType)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    lines = ordered.select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(digest, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
