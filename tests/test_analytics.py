"""Analyses on small built inputs (thresholds, nulls, ties) and against reference SQL on whole tables."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from wikipulse.operators import activity, edits, reporting, windows
from wikipulse.plans import catalog

BASE = "event_time timestamp, id bigint, type string, title string, user string, wiki string, bot boolean"
EDITS = ("title string, event_time timestamp, user string, wiki string, old_length int, new_length int, "
         "revision_old bigint, revision_new bigint")
T = dt.datetime(2024, 1, 1)


def at(seconds):
    return T + dt.timedelta(seconds=seconds)


def base_rows(spark, rows):
    return spark.createDataFrame(rows, BASE)


def edit_rows(spark, changes, title="P", start=0, wiki="w"):
    """One page's edits with the given signed size changes, one second apart."""
    rows = []
    for i, c in enumerate(changes):
        old = None if c is None else 10000
        new = None if c is None else 10000 + c
        rows.append((title, at(start + i), f"u{i}", wiki, old, new, i, i + 1))
    return spark.createDataFrame(rows, EDITS)


def test_user_activity_excludes_true_and_null_bot(spark):
    df = base_rows(spark, [(at(0), 1, "edit", "A", "u", "w", False), (at(1), 2, "edit", "A", "u", "w", True),
                           (at(2), 3, "edit", "A", "u", "w", None)])
    assert [tuple(r) for r in activity.user_activity(df).collect()] == [("u", 1)]


def test_suspicious_threshold_is_strict(spark):
    df = edit_rows(spark, [5000, 5001, -5001, None])
    assert sorted(r.size_diff for r in edits.suspicious_edits(df).collect()) == [5001, 5001]


def test_anomaly_boundaries(spark):
    ten_and_one = edit_rows(spark, [0] * 10 + [100])
    out = edits.size_anomalies(ten_and_one).collect()
    assert len(out) == 1 and abs(out[0].z_score - 3.015113) < 1e-6
    assert edits.size_anomalies(edit_rows(spark, [0] * 9 + [100])).count() == 0
    assert edits.size_anomalies(edit_rows(spark, [7, 7, 7])).count() == 0
    assert edits.size_anomalies(edit_rows(spark, [7])).count() == 0
    assert edits.size_anomalies(edit_rows(spark, [])).count() == 0


def test_trending_threshold_and_window_edges(spark):
    five = [(at(i), i, "edit", "A", "u", "w", False) for i in range(5)]
    assert windows.trending_pages(base_rows(spark, five)).count() == 0
    six = five + [(at(10), 9, "edit", "A", "u", "w", False)]
    assert [r.edit_count for r in windows.trending_pages(base_rows(spark, six)).collect()] == [6]
    edge = [(T + dt.timedelta(minutes=9, seconds=59, microseconds=999000), i, "e", "A", "u", "w", False) for i in range(5)]
    edge.append((T + dt.timedelta(minutes=10), 9, "e", "A", "u", "w", False))
    assert windows.trending_pages(base_rows(spark, edge)).count() == 0


def test_trending_page_key(spark):
    rows = [(at(i), i, "edit", "A", "u", w, False) for w in ("x", "y") for i in range(3)]
    df = base_rows(spark, rows)
    assert [r.edit_count for r in windows.trending_pages(df).collect()] == [6]
    assert windows.trending_pages(df, page_key=("wiki", "title")).count() == 0


@pytest.mark.parametrize("users,events,kept", [(3, 9, False), (4, 8, False), (4, 9, True)])
def test_edit_war_thresholds(spark, users, events, kept):
    rows = [(at(i), i, "edit", "A", f"u{i % users}", "w", False) for i in range(events)]
    assert windows.edit_wars(base_rows(spark, rows)).count() == (1 if kept else 0)


def test_edit_war_null_user_is_not_a_user(spark):
    rows = [(at(i), i, "edit", "A", [None, "a", "b", "c"][i % 4], "w", False) for i in range(9)]
    assert windows.edit_wars(base_rows(spark, rows)).count() == 0


def test_reverts_examples(spark):
    out = edits.reverts(edit_rows(spark, [100, -149, 199, 199])).orderBy("event_time").collect()
    assert [(r.size_diff, r.prev_diff) for r in out] == [(149, 100), (199, 199)]
    assert edits.reverts(edit_rows(spark, [100, None, 100])).count() == 0
    opposite = edits.reverts(edit_rows(spark, [100, -120, -130]), opposite_sign=True).collect()
    assert [(r.size_diff, r.prev_diff) for r in opposite] == [(120, 100)]


def test_previous_size_crosses_chunks_and_ties(spark):
    # Edits hours apart fall in different time chunks; the predecessor still carries over.
    rows = [("P", at(h * 7200), f"u{h}", "w", 100, 100 + h, h, h + 1) for h in range(6)]
    rows.append(("P", at(5 * 7200), "u9", "w", 100, 200, 5, 6))
    rows.append((None, at(3), "n", "w", 1, 2, 1, 2))
    rows.append((None, at(4), "n", "w", 1, 5, 2, 3))
    out = edits.previous_edit_size(spark.createDataFrame(rows, EDITS), chunk_seconds=3600).collect()
    titled = sorted((r.event_time, r.user, r.size_diff, r.prev_diff) for r in out if r.title == "P")
    assert [x[3] for x in titled[:6]] == [None, 0, 1, 2, 3, 4]
    assert titled[6][3] == 5  # same time, later user breaks the tie
    nulls = sorted((r.event_time, r.prev_diff) for r in out if r.title is None)
    assert [p for _, p in nulls] == [None, 1]


def test_overview_over_whole_tables(spark):
    rows = [(at(i), i, "edit", "A", f"u{i}", "w", False) for i in range(250)]
    base = base_rows(spark, rows)
    kpi = reporting.overview_metrics(activity.wiki_counts(base), activity.user_activity(base)).first()
    assert tuple(kpi) == (250, 250, 1)
    empty = base_rows(spark, [])
    assert tuple(reporting.overview_metrics(activity.wiki_counts(empty), activity.user_activity(empty)).first()) == (0, 0, 0)


def test_approximations_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {(r.title, r.window_start): r.unique_users for r in windows.edit_wars(catalog._base(spark, folder), user_threshold=-1, edit_threshold=8).collect()}
    approx = catalog.edit_wars_approx(spark, folder).collect()
    for r in approx:
        truth = exact[(r.title, r.window_start)]
        assert abs(r.unique_users - truth) <= max(1, 0.05 * truth)
        assert r.total_edits > 8
    returned = {(r.title, r.window_start) for r in approx}
    for key, truth in exact.items():
        if truth - 3 > max(1, 0.05 * truth):
            assert key in returned
    base = catalog._base(spark, folder)
    truth = {r.wiki: r.n for r in activity.human_events(base).groupBy("wiki").agg(F.count_distinct("user").alias("n")).collect()}
    for r in activity.active_users_approx(base).collect():
        if r.scope == "wiki":
            assert abs(r.approx_users - truth[r.wiki]) <= max(1, 0.05 * truth[r.wiki])


SQL_CASES = {
    "wiki_counts": activity.WIKI_COUNTS_SQL,
    "user_activity": activity.USER_ACTIVITY_SQL,
    "trending_pages": windows.TRENDING_PAGES_SQL,
    "trending_pages_by_wiki": windows.TRENDING_PAGES_BY_WIKI_SQL,
    "edit_wars": windows.EDIT_WARS_SQL,
    "edit_wars_by_wiki": windows.EDIT_WARS_BY_WIKI_SQL,
    "edit_sizes": edits.EDIT_SIZES_SQL,
    "suspicious_edits": edits.SUSPICIOUS_EDITS_SQL,
    "edit_size_stats": edits.EDIT_SIZE_STATS_SQL,
    "size_anomalies": edits.SIZE_ANOMALIES_SQL,
    "previous_edit_size": edits.PREVIOUS_EDIT_SIZE_SQL,
    "reverts": edits.REVERTS_SQL,
    "reverts_by_wiki": edits.REVERTS_BY_WIKI_SQL,
    "reverts_opposite_sign": edits.REVERTS_OPPOSITE_SIGN_SQL,
    "overview_metrics": reporting.OVERVIEW_METRICS_SQL,
    "top_active_users": reporting.TOP_ACTIVE_USERS_SQL,
    "top_trending_windows": reporting.TOP_TRENDING_WINDOWS_SQL,
    "panel_wiki_events": reporting.PANEL_WIKI_EVENTS_SQL,
    "panel_trending_titles": reporting.PANEL_TRENDING_TITLES_SQL,
    "panel_edit_war_titles": reporting.PANEL_EDIT_WAR_TITLES_SQL,
    "panel_anomalies": reporting.PANEL_ANOMALIES_SQL,
    "editing_sessions": activity.EDITING_SESSIONS_SQL,
    "editing_sessions_by_wiki": activity.EDITING_SESSIONS_BY_WIKI_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_queries_equal_reference_sql(spark, data_root, scale):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("events_base", "events_edit"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{scale}/{t}.parquet')")
    for name, sql in SQL_CASES.items():
        got = bag(getattr(catalog, name)(spark, f"{data_root}/{scale}").collect())
        want = bag(con.execute(sql).fetchall())
        assert got == want, name
