"""Data-quality reports against brute-force Python over the same message rows."""

import datetime as dt
import json
from collections import defaultdict

from tests.helpers import bag
from wikipulse.operators import quality
from wikipulse.schemas import MESSAGE_SCHEMA
from wikipulse.sources.messages import read_message_log

UTC = dt.timezone.utc


def payload_id(value):
    if value is None:
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(value.decode("utf-8", "replace").lstrip(" \t\r\n"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    v = obj.get("id")
    if isinstance(v, bool) or not isinstance(v, int) or not -(2**63) <= v < 2**63:
        return None
    return v


def test_replayed_payloads_whole_log(spark, data_root):
    log = read_message_log(spark, f"{data_root}/sf0.01/messages.parquet")
    got = bag(quality.replayed_payloads(log).collect())
    seen = {}
    for r in log.collect():
        seen[(r.partition, r.offset)] = (payload_id(r.value), r.timestamp)
    per_id = defaultdict(list)
    for pid, t in seen.values():
        if pid is not None:
            per_id[pid].append(t)
    want = bag(
        (pid, len(ts), min(ts), max(ts), (max(ts) - min(ts)).total_seconds())
        for pid, ts in per_id.items() if len(ts) > 1
    )
    assert got == want
    assert got


def test_equal_payload_ids_of_two_wikis_are_no_repeat(spark):
    t0 = dt.datetime(2026, 3, 3, 10, 0, 0)
    # Made-up payloads: two wikis number a change alike; only the second one is sent twice.
    sent = [("a", "one"), ("b", "one"), ("b", "two")]
    rows = [
        (i, 0, t0 + dt.timedelta(seconds=i), 0, "t", None, json.dumps({"id": 7 if uid == "one" else 8, "meta": {"id": f"{wiki}-{uid}"}}).encode())
        for i, (wiki, uid) in enumerate([*sent, sent[2]])
    ]
    out = quality.replayed_payloads(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert [(r.event_id, r.deliveries, r.delay_seconds) for r in out] == [(8, 2, 1.0)]


def test_event_lateness_small(spark):
    t0 = dt.datetime(2026, 3, 3, 10, 0, 0)
    # Made-up payloads: three changes logged 5, 10 and 3600 seconds late, one unreadable time.
    rows = []
    for i, lag in enumerate([5, 10, 3600]):
        change = (t0 - dt.timedelta(seconds=lag)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        value = json.dumps({"meta": {"dt": change}, "wiki": "w"}).encode()
        rows.append((i, 0, t0, 0, "t", None, value))
    rows.append((9, 0, t0, 0, "t", None, b'{"meta":{"dt":"soon"},"wiki":"w"}'))
    out = quality.event_lateness(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert [(r.wiki, r.hour, r.changes, r.median_lag_seconds, r.p99_lag_seconds, r.max_lag_seconds) for r in out] == [
        ("w", t0, 3, 10.0, 3600.0, 3600.0)
    ]


def test_hourly_edit_volume(spark):
    from wikipulse.operators import changes

    t0 = dt.datetime(2026, 3, 3, 10, 15, 0)
    # Made-up edits: +100 and -40 by a human, +5 by a bot, one edit with a missing length, one log row.
    payloads = [
        {"type": "edit", "wiki": "w", "bot": False, "length": {"old": 10, "new": 110}},
        {"type": "edit", "wiki": "w", "bot": False, "length": {"old": 50, "new": 10}},
        {"type": "edit", "wiki": "w", "bot": True, "length": {"old": 1, "new": 6}},
        {"type": "edit", "wiki": "w", "bot": False, "length": {"new": 6}},
        {"type": "log", "wiki": "w", "bot": False},
    ]
    rows = [(i, 0, t0, 0, "t", None, json.dumps(p).encode()) for i, p in enumerate(payloads)]
    ch = changes.changes_from_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    out = {r.bot: tuple(r)[3:] for r in quality.hourly_edit_volume(ch).collect()}
    assert out == {False: (3, 100, 40, 60), True: (1, 5, 0, 5)}


def test_title_form_collisions(spark, data_root):
    import unicodedata

    from wikipulse.operators import changes

    log = read_message_log(spark, f"{data_root}/sf0.1/messages.parquet")
    base = changes.base_events(changes.changes_from_messages(log))
    got = {r.normalized_title: (tuple(r.variants), r.rows) for r in quality.title_form_collisions(base).collect()}
    counts = defaultdict(lambda: defaultdict(int))
    for r in base.select("title").collect():
        if r.title is not None:
            counts[unicodedata.normalize("NFC", r.title)][r.title] += 1
    want = {k: (tuple(sorted(v)), sum(v.values())) for k, v in counts.items() if len(v) > 1}
    assert got == want
    assert got


def test_trending_normalized_matches_python(spark, data_root):
    import unicodedata

    from wikipulse.operators import changes, windows

    log = read_message_log(spark, f"{data_root}/sf0.1/messages.parquet")
    base = changes.base_events(changes.changes_from_messages(log))
    counts = defaultdict(int)
    for r in base.select("title", "event_time").collect():
        t = None if r.title is None else unicodedata.normalize("NFC", r.title)
        start = dt.datetime.fromtimestamp(r.event_time.replace(tzinfo=UTC).timestamp() // 600 * 600, UTC).replace(tzinfo=None)
        counts[(t, start)] += 1
    want = {(t, w, n) for (t, w), n in counts.items() if n > 5}
    got = {tuple(r) for r in windows.trending_pages_normalized(base).collect()}
    assert got == want
    raw = {tuple(r) for r in windows.trending_pages(base).collect()}
    assert got != raw


def test_edit_wars_normalized_matches_python(spark, data_root):
    import unicodedata

    from wikipulse.operators import changes, windows

    log = read_message_log(spark, f"{data_root}/sf0.1/messages.parquet")
    base = changes.base_events(changes.changes_from_messages(log))
    groups = defaultdict(lambda: [0, set()])
    for r in base.select("title", "user", "event_time").collect():
        t = None if r.title is None else unicodedata.normalize("NFC", r.title)
        start = dt.datetime.fromtimestamp(r.event_time.replace(tzinfo=UTC).timestamp() // 300 * 300, UTC).replace(tzinfo=None)
        g = groups[(t, start)]
        g[0] += 1
        if r.user is not None:
            g[1].add(r.user)
    want = {(t, w, len(us), n) for (t, w), (n, us) in groups.items() if len(us) > 3 and n > 8}
    got = {tuple(r) for r in windows.edit_wars_normalized(base).collect()}
    assert got == want and got


def test_bot_share_by_wiki_matches_python(spark, data_root):
    from wikipulse.operators import changes

    log = read_message_log(spark, f"{data_root}/odd/messages.parquet")
    ch = changes.changes_from_messages(log)
    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in ch.select("wiki", "event_time", "bot", "type", "length").collect():
        hour = dt.datetime.fromtimestamp(r.event_time.replace(tzinfo=UTC).timestamp() // 3600 * 3600, UTC).replace(tzinfo=None)
        a = acc[(r.wiki, hour)]
        a[0] += 1
        a[1] += r.bot is not None
        a[2] += r.bot is True
        if r.type == "edit" and r.length is not None and r.length.old is not None and r.length.new is not None:
            size = abs(r.length.new - r.length.old)
            a[3] += size
            a[4] += size if r.bot is True else 0
    want = bag((w, h, e, f, b, (b / f if f else None), s, bs) for (w, h), (e, f, b, s, bs) in acc.items())
    assert bag(quality.bot_share_by_wiki(ch).collect()) == want
