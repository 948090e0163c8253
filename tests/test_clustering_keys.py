"""Clustering invariants, key upkeep, saved results and whole batch jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from wikipulse.plans import backfill, batch, catalog
from wikipulse.sources.tables import TableStore, read_table, write_table

EDITS = ("title string, event_time timestamp, user string, wiki string, old_length int, new_length int, "
         "revision_old bigint, revision_new bigint")
T = dt.datetime(2024, 1, 1)


def users_with(spark, means):
    rows = [("P", T, f"u{i}", "w", 0, int(m), i, i + 1) for i, m in enumerate(means)]
    return spark.createDataFrame(rows, EDITS)


def test_write_modes(spark, scratch):
    store = TableStore(scratch)
    df = spark.createDataFrame([("w", 1)], "wiki string, event_count bigint")
    write_table(df, store, "t", mode="overwrite")
    write_table(df, store, "t", mode="overwrite")
    assert read_table(spark, store, "t").count() == 1
    write_table(df, store, "t", mode="append")
    assert read_table(spark, store, "t").count() == 2


def test_batch_job_rerun_is_identical(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    store = TableStore(scratch)
    base, edit_rows = catalog._base(spark, folder), catalog._edits(spark, folder)
    first = {r.table_name: r.row_count for r in batch.run_analytics(spark, base, edit_rows, store).collect()}
    snapshot = {t: bag(store.read(spark, t).collect()) for t in batch.RESULT_TABLES}
    second = {r.table_name: r.row_count for r in batch.run_analytics(spark, base, edit_rows, store).collect()}
    assert first == second and set(first) == set(batch.RESULT_TABLES)
    assert {t: bag(store.read(spark, t).collect()) for t in batch.RESULT_TABLES} == snapshot
    assert first["analytics_trending"] == catalog.trending_pages(spark, folder).count()
    assert first["analytics_reverts"] == catalog.reverts(spark, folder).count()


def test_rebuild_from_raw_equals_routes(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    store = TableStore(scratch)
    rebuilt = catalog.rebuild_tables_from_raw(spark, folder)
    assert bag(rebuilt.collect()) == bag(catalog.base_events(spark, folder).collect())
    raw = catalog.raw_events(spark, folder)
    backfill.rebuild_tables_from_raw(raw, store)
    backfill.rebuild_tables_from_raw(raw, store)
    assert bag(store.read(spark, "events_edit").collect()) == bag(catalog.edit_events(spark, folder).collect())


def test_capture_round_trip(spark, data_root):
    folder = f"{data_root}/sf0.001"
    log = catalog.capture_feed_to_messages(spark, folder)
    payloads = catalog.sse_payloads(spark, folder)
    assert bag(log.select("line_id", "value").collect()) == bag(payloads.collect())
    assert log.where(F.col("key").isNotNull()).count() == 0
    published = catalog.publish_events(spark, folder)
    raw = catalog.raw_events(spark, folder).where("raw_json IS NOT NULL AND length(raw_json) > 0")
    assert bag(published.select("value").collect()) == bag(raw.select("raw_json").collect())


def test_first_day_is_a_utc_day(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 30),), (dt.datetime(2026, 3, 3, 1, 0),)], "event_time timestamp")
    since, until = batch.first_day(df)
    assert (since, until) == (dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3))
    assert batch.first_day(df.limit(0)) == (None, None)


def test_dashboard_refresh(spark, data_root, scratch):
    from wikipulse.plans import refresh

    folder = f"{data_root}/sf0.01"
    base, edit_rows = catalog._base(spark, folder), catalog._edits(spark, folder)
    items = {r.item: r.value for r in refresh.dashboard_refresh(spark, base, edit_rows, TableStore(scratch), n=5).collect()}
    kpi = catalog.overview_metrics(spark, folder).first()
    assert (items["total_events"], items["active_users"], items["wikis"]) == tuple(kpi)
    for panel in ("wiki_events", "trending_titles", "edit_war_titles", "anomalies"):
        assert items[f"panel_{panel}"] == 5
    top = TableStore(scratch).read(spark, "dashboard_trending_titles").orderBy(F.col("edit_count").desc()).collect()
    full = catalog.panel_trending_titles(spark, folder).orderBy(F.col("edit_count").desc()).collect()
    assert top[0].edit_count == full[0].edit_count


def _latest_rows(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or r.event_time > best[k][0].event_time:
            best[k] = [r]
        elif r.event_time == best[k][0].event_time:
            best[k].append(r)
    return {k: {tuple(x) for x in v} for k, v in best.items()}


def test_latest_and_merge_on_odd_tables(spark, data_root):
    folder = f"{data_root}/odd"
    stored = catalog._edits(spark, folder).collect()
    def key(r):
        return (r.wiki, r.revision_new)

    expect = _latest_rows(stored, key)
    got = catalog.latest_by_key(spark, folder).collect()
    assert len(got) == len(expect)
    for r in got:
        assert tuple(r) in expect[key(r)]

    incoming = catalog.edit_events(spark, folder).collect()
    def kept(rows):
        return [r for r in rows if r.wiki is not None and r.revision_new is not None]

    old, new = _latest_rows(kept(stored), key), _latest_rows(kept(incoming), key)
    merged = catalog.merge_edits_into_store(spark, folder).collect()
    assert {key(r) for r in merged} == set(old) | set(new)
    assert len(merged) == len(set(old) | set(new))
    for r in merged:
        assert tuple(r) in (new.get(key(r)) or old[key(r)])
