"""Conversation repair against an exhaustive search over edits; all turns are made up for the test."""

import hashlib
import itertools

import numpy as np
import pytest

from wikipulse.llm import conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """The least (cost, letters, turns) over all edits, with every way there carried along whole."""

    def inserted(ways):
        for _ in range(2):
            for state, (cost, log, out) in list(ways.items()):
                add(ways, FOLLOWS[state], (cost + 3, log + "I", (*out, f"{NAMES[FOLLOWS[state]]}:")))
        return ways

    def add(ways, state, way):
        ways[state] = min(ways.get(state, way), way)

    ways, seen = inserted({"": (0, "", ())}), set()
    for role, text in turns:
        ahead: dict = {}
        fixed = text.strip() and (role, text) not in seen
        extra = 0 if text.strip()[-1:] in (".", "!", "?") else 3
        seen.add((role, text))
        for state, (cost, log, out) in ways.items():
            add(ahead, state, (cost + 4, log + "D", out))
            if fixed:
                new = FOLLOWS[state]
                add(ahead, new, (cost + 3 + extra, log + "R", (*out, f"{NAMES[new]}:{text}")))
                if role[:1] == new or (state, role[:1]) == ("", "s"):
                    add(ahead, role[:1], (cost + extra, log + "K", (*out, f"{role}:{text}")))
        ways = inserted(ahead)
    return min(ways[s] for s in ("", "a") if s in ways)


def repaired(spark, rows, schema="conv_id long, turn long, role string, text string, row string, place int"):
    turns = conversations.number_turns(spark.createDataFrame([(*r, "clash", 1) for r in rows], schema))
    logs = conversations.repair_logs(turns)
    sums = {r.conv_id: r.sha256 for r in conversations.digests(conversations.repaired_turns(turns, logs)).collect()}
    return {r.conv_id: (*r[1:8], sums.get(r.conv_id, hashlib.sha256().hexdigest())) for r in logs.collect()}


@pytest.fixture(scope="module")
def cases():
    rng = np.random.default_rng(11)
    roles, texts = ["system", "user", "assistant", "tool"], ["Yes.", "No!", "cut", "", "a\nb?", "Why? "]
    short = [list(zip(x, itertools.cycle(["One.", "Two.", "Three."]))) for n in (1, 2, 3) for x in itertools.product(roles, repeat=n)]
    return short + [[(rng.choice(roles), f"{rng.choice(texts)}" if rng.random() < 0.5 else f"{i}.") for i in range(rng.integers(1, 40))] for _ in range(150)]


def test_repairs_are_the_cheapest(spark, cases):
    rows = [(c, i, str(role), text) for c, turns in enumerate(cases) for i, (role, text) in enumerate(turns)]
    for c, row in repaired(spark, rows).items():
        cost, log, out = cheapest([(str(r), t) for r, t in cases[c]])
        assert (row[5], row[6], row[7]) == (cost, log, hashlib.sha256("\n".join(out).encode()).hexdigest()), cases[c]


def test_a_long_conversation_spans_many_batches(spark):
    n = 30_000
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(n)] + [(8, 0, "user", "Hi."), (6, 5, None, None)]
    got = repaired(spark, rows)
    assert got[7][:7] == (0, 0, 0, 0, 0, 0, "K" * n) and got[8][5:7] == (3, "KI") and got[6][:7] == (0, 1, 0, 0, 0, 4, "D")


def test_faults_and_gaps(spark):
    rows = [(1, None, "user", "First."), (1, 2, "user", "First."), (1, 6, "assistant", "So"), (1, 6, "assistant", " "), (2, None, "user", "Q?"), (None, 1, "user", "Q?")]
    got = repaired(spark, rows)
    assert got[1][:5] == (3, 1, 1, 1, 2) and got[2][0] == 0 and got[None][6] == "KI"
    assert repaired(spark, [], "conv_id long, turn long, role string, text string, row string, place int") == {}
