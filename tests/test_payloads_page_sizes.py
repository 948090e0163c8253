"""Fields of payloads, and live page sizes, against plain counts in Python."""

import json

from pyspark.sql import functions as F

from tests.helpers import bag, ts
from wikipulse.operators import changes
from wikipulse.operators.payloads import expected_types, payload_fields
from wikipulse.schemas import MESSAGE_SCHEMA
from wikipulse.sources.messages import read_message_log, read_message_stream
from wikipulse.sources.tables import TableStore
from wikipulse.streaming.page_sizes import compact_page_sizes, read_page_sizes, save_page_history, start_page_sizes

KINDS = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def log(spark, *values):
    rows = [(i, 0, ts(f"2026-03-03 00:00:{i:02d}"), 0, "t", None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_fields_of_odd_payloads(spark):
    values = [  # made-up payloads
        b'{"id": 1, "a": {"b": null, "c.d": [1, {"x": 2}]}, "a.b": null}', b' {"id": "1", "id": NaN} and more', b'{"bot": true, "length": {"old": 1e3}}',
        b'{"id": 1', b"[]", b"null", b"", None, b"{}", b'{"\xff": ""}', b'{"\\ud800": 1, "": {"": 0}}', b'{"id": ' + b"9" * 5000 + b"}", b'{"deep": ' + b"[" * 100_000,
    ]
    got = {(r.path, r.json_type): (r.messages, r.first_seen.second, r.last_seen.second, r.expected_type) for r in payload_fields(log(spark, *values)).collect()}
    assert got == {
        ("id", "number"): (3, 0, 11, "number"), ("a", "object"): (1, 0, 0, None), ("a.b", "null"): (1, 0, 0, None), ("a.c.d", "array"): (1, 0, 0, None),
        ("bot", "boolean"): (1, 2, 2, "boolean"), ("length", "object"): (1, 2, 2, "object"), ("length.old", "number"): (1, 2, 2, "number"),
        ("�", "string"): (1, 9, 9, None), ("?", "number"): (1, 10, 10, None), ("", "object"): (1, 10, 10, None), (".", "number"): (1, 10, 10, None),
    }
    assert payload_fields(log(spark, *values).limit(0)).isEmpty()


def test_fields_of_a_whole_log(spark, data_root):
    messages = read_message_log(spark, f"{data_root}/sf0.01/messages.parquet")
    want: dict = {}

    def walk(node, above, found):
        for key, value in node.items():
            found.add((above + key, KINDS[type(value)]))
            if isinstance(value, dict):
                walk(value, f"{above}{key}.", found)
        return found

    for value, time in messages.select("value", "timestamp").collect():
        try:
            payload, _ = json.JSONDecoder().raw_decode(bytes(value or b"").decode("utf-8", "replace").lstrip())
        except ValueError:
            continue
        for field in walk(payload, "", set()) if isinstance(payload, dict) else ():
            n, first, last = want.get(field, (0, time, time))
            want[field] = (n + 1, min(first, time), max(last, time))
    expected = expected_types()
    assert len(expected) == 18 and expected["meta"] == "object" and expected["revision.new"] == "number"
    assert bag(payload_fields(messages).collect()) == bag((*k, *v, expected.get(k[0])) for k, v in want.items())


def test_page_sizes_follow_the_greatest_revision(spark, data_root, scratch):
    history, messages = spark.read.parquet(f"{data_root}/odd/events_edit.parquet"), read_message_log(spark, f"{data_root}/odd/messages.parquet")
    store = TableStore(scratch)
    save_page_history(history, store)
    flat = changes.changes_from_messages(messages).where("type in ('edit', 'new')")
    rows = history.select("wiki", "title", "revision_new", "new_length", "user", "event_time").collect() + flat.select("wiki", "title", "revision.new", "length.new", "user", "event_time").collect()
    held: dict = {}
    for wiki, title, *rest in rows:
        if None not in (wiki, title, rest[0]):
            held.setdefault((wiki, title), []).append(rest)
    want = []
    for page, found in held.items():
        top = [r for r in found if r[0] == max(r[0] for r in found)]
        sizes, users = ([r[k] for r in top if r[k] is not None] for k in (1, 2))
        want.append((*page, top[0][0], max(sizes, default=None), max(users, default=None), min(r[3] for r in top)))

    for part in range(3):  # late parts first, the last one again under a new checkpoint
        messages.where(F.pmod(F.xxhash64("offset"), F.lit(3)) == part).coalesce(1).write.parquet(f"{scratch}/landing/p{part}")
    for run, files in (("one", "p2"), ("two", "*"), ("three", "p0")):
        stream = read_message_stream(spark, f"{scratch}/landing/{files}", max_files_per_trigger=1)
        start_page_sizes(stream, store, f"{scratch}/{run}", trigger={"availableNow": True}).awaitTermination()
        if run == "one":
            compact_page_sizes(spark, store)
    assert bag(read_page_sizes(spark, store).collect()) == bag(want)
    assert compact_page_sizes(spark, store) == compact_page_sizes(spark, store)
    assert bag(read_page_sizes(spark, store).collect()) == bag(want)
