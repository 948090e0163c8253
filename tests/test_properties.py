"""Property tests: windows and reverts against pure-Python brute force on random inputs."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import bag
from wikipulse.operators import edits, windows

T = dt.datetime(2024, 1, 1)
BASE = "event_time timestamp, id bigint, type string, title string, user string, wiki string, bot boolean"
EDITS = ("title string, event_time timestamp, user string, wiki string, old_length int, new_length int, "
         "revision_old bigint, revision_new bigint")

titles = st.sampled_from(["A", "B", "A ", None])
users = st.sampled_from(["u1", "u2", "u3", "u4", "u5", None])
wikis = st.sampled_from(["x", "y", None])
seconds = st.integers(min_value=0, max_value=4 * 3600)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(seconds, titles, users, wikis), max_size=60), st.integers(1, 5))
def test_windows_match_brute_force(spark, rows, parts):
    data = [(T + dt.timedelta(seconds=s), i, "edit", t, u, w, False) for i, (s, t, u, w) in enumerate(rows)]
    base = spark.createDataFrame(data, BASE).repartition(parts)
    counts = defaultdict(int)
    groups = defaultdict(lambda: [0, set()])
    for ts, _, _, t, u, _, _ in data:
        sec = int((ts - T).total_seconds())
        counts[(t, T + dt.timedelta(seconds=sec // 600 * 600))] += 1
        g = groups[(t, T + dt.timedelta(seconds=sec // 300 * 300))]
        g[0] += 1
        if u is not None:
            g[1].add(u)
    want_t = bag((t, w, n) for (t, w), n in counts.items() if n > 5)
    want_w = bag((t, w, len(us), n) for (t, w), (n, us) in groups.items() if len(us) > 1 and n > 2)
    assert bag(windows.trending_pages(base).collect()) == want_t
    assert bag(windows.edit_wars(base, user_threshold=1, edit_threshold=2).collect()) == want_w


def _key(v):
    return (v is not None, v if v is not None else 0)


@SETTINGS
@given(
    st.lists(
        st.tuples(seconds, titles, users, wikis, st.one_of(st.none(), st.integers(0, 300)),
                  st.one_of(st.none(), st.integers(0, 300)), st.one_of(st.none(), st.integers(0, 3))),
        max_size=60,
    ),
    st.integers(1, 5),
    st.sampled_from([60, 600, 3600]),
)
def test_reverts_match_brute_force(spark, rows, parts, chunk):
    # Coarse times and revisions make ties on the ordering columns common.
    data = [(t, T + dt.timedelta(seconds=s // 120 * 120), u, w, old, new, None, rev)
            for (s, t, u, w, old, new, rev) in rows]
    df = spark.createDataFrame(data, EDITS).repartition(parts)
    pages = defaultdict(list)
    for r in data:
        pages[r[0]].append(r)
    want = []
    for page_rows in pages.values():
        # time, revision_new, wiki, user, then the remaining columns; nulls first
        page_rows.sort(key=lambda r: (_key(r[1]), _key(r[7]), _key(r[3]), _key(r[2]), _key(r[4]), _key(r[5]), _key(r[6])))
        prev = None
        for i, r in enumerate(page_rows):
            size = None if r[4] is None or r[5] is None else abs(r[5] - r[4])
            if i > 0 and size is not None and prev is not None and abs(size - prev) < 50:
                want.append((*r, size, prev))
            prev = size
    got = edits.reverts(df, chunk_seconds=chunk).collect()
    assert bag(got) == bag(want)


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**20, 10**20) | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8,
)
whitespace = st.sampled_from(["", " ", "\t", "\n ", "\r\n"])
junk = st.sampled_from(["", "", "", "x", "}", "]", ",", " 1", "{", "[]", "NaN", " null", "\"", "//"])


@st.composite
def json_texts(draw):
    import json as pyjson

    text = pyjson.dumps(draw(json_values), ensure_ascii=draw(st.booleans()))
    if draw(st.integers(0, 4)) == 0 and len(text) > 1:
        text = text[: draw(st.integers(0, len(text) - 1))]
    if draw(st.integers(0, 6)) == 0:
        text = text.replace("null", draw(st.sampled_from(["NaN", "Infinity", "-Infinity"])), 1)
    return draw(whitespace) + text + draw(whitespace) + draw(junk)


@SETTINGS
@given(st.lists(json_texts(), min_size=1, max_size=80))
def test_json_value_test_matches_python(spark, texts):
    from tests.helpers import python_json_object_prefix, python_json_value
    from wikipulse.functions.json import is_json_object, is_json_value

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.v, r.o) for r in df.select("i", is_json_value("t").alias("v"), is_json_object("t").alias("o")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (python_json_value(t), python_json_object_prefix(t)), repr(t)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 6 * 3600), st.sampled_from(["bot", "a", "b", None])), max_size=80),
    st.sampled_from([300, 600, 3600]),
    st.integers(1, 4),
)
def test_sessions_match_brute_force(spark, rows, chunk, parts):
    from wikipulse.operators import activity

    data = [(T + dt.timedelta(seconds=s), i, "edit", "P", u, "w", False) for i, (s, u) in enumerate(rows)]
    base = spark.createDataFrame(data, BASE).repartition(parts)
    by_user = defaultdict(list)
    for r in data:
        if r[4] is not None:
            by_user[r[4]].append(r[0])
    want = []
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        count = 0
        for t in times:
            if (t - prev).total_seconds() > 1800:
                want.append((user, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        want.append((user, start, prev, count))
    got = activity.editing_sessions(base, gap_seconds=1800, chunk_seconds=chunk).collect()
    assert bag(got) == bag(want)


@SETTINGS
@given(
    st.lists(
        st.tuples(seconds, titles, users, wikis, st.one_of(st.none(), st.integers(0, 300)),
                  st.one_of(st.none(), st.integers(0, 300)), st.one_of(st.none(), st.integers(0, 3))),
        max_size=60,
    ),
    st.integers(1, 4),
)
def test_reverts_by_wiki_match_brute_force(spark, rows, parts):
    data = [(t, T + dt.timedelta(seconds=s // 120 * 120), u, w, old, new, None, rev)
            for (s, t, u, w, old, new, rev) in rows]
    df = spark.createDataFrame(data, EDITS).repartition(parts)
    pages = defaultdict(list)
    for r in data:
        pages[(r[3], r[0])].append(r)
    want = []
    for page_rows in pages.values():
        # time, revision_new, user, then the remaining columns; nulls first
        page_rows.sort(key=lambda r: (_key(r[1]), _key(r[7]), _key(r[2]), _key(r[4]), _key(r[5]), _key(r[6])))
        prev = None
        for i, r in enumerate(page_rows):
            size = None if r[4] is None or r[5] is None else abs(r[5] - r[4])
            if i > 0 and size is not None and prev is not None and abs(size - prev) < 50:
                want.append((*r, size, prev))
            prev = size
    got = edits.reverts(df, page_key=("wiki", "title"), chunk_seconds=600).collect()
    assert bag(got) == bag(want)
