"""Streaming jobs equal their batch counterparts, across several micro-batches, restarts and replays."""

import json
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.helpers import bag
from wikipulse.operators import activity, changes, edits, windows
from wikipulse.sources.messages import read_message_log, read_message_stream
from wikipulse.sources.tables import TableStore
from wikipulse.streaming import live
from wikipulse.streaming.reverts import read_live_reverts, start_live_reverts

DRAIN = {"availableNow": True}


@pytest.fixture(scope="module")
def landed(spark, data_root, tmp_path_factory):
    """The sf0.001 log landed as three files by log time, so streams see several micro-batches."""
    log = read_message_log(spark, f"{data_root}/sf0.001/messages.parquet")
    root = str(tmp_path_factory.mktemp("landing"))
    t = log.withColumn("_t", F.unix_micros("timestamp"))
    cuts = t.approxQuantile("_t", [1 / 3, 2 / 3], 0.0)
    parts = [F.col("_t") < cuts[0], (F.col("_t") >= cuts[0]) & (F.col("_t") < cuts[1]), F.col("_t") >= cuts[1]]
    for i, cond in enumerate(parts):
        t.where(cond).drop("_t").coalesce(1).write.parquet(f"{root}/p{i}")
    return root, log


def stream(spark, root, files=1):
    return read_message_stream(spark, f"{root}/*", max_files_per_trigger=files)


def test_live_aggregates_equal_batch(spark, landed, scratch):
    root, log = landed
    base = changes.base_events(changes.changes_from_messages(log))
    cases = {
        "wiki": (live.live_wiki_counts, ["wiki"], "wiki string, event_count bigint", activity.wiki_counts(base)),
        "users": (live.live_user_activity, ["user"], "user string, activity_count bigint", activity.user_activity(base)),
        "trending": (live.live_trending_pages, ["title", "window_start"],
                     "title string, window_start timestamp, edit_count bigint", windows.trending_pages(base)),
    }
    for name, (build, keys, ddl, expected) in cases.items():
        store = TableStore(f"{scratch}/{name}")
        agg = build(changes.changes_from_messages(stream(spark, root)))
        live.start_upserts(agg, store, "t", f"{scratch}/{name}-ckpt", trigger=DRAIN).awaitTermination()
        assert bag(live.read_upserts(spark, store, "t", keys, ddl).collect()) == bag(expected.collect()), name


def test_live_edit_wars_equal_batch(spark, landed, scratch):
    root, log = landed
    wars = windows.edit_wars(changes.base_events(changes.changes_from_messages(log)))
    # Portions arrive in log-time order, so a two-hour watermark drops nothing.
    for watermark in (None, "2 hours"):
        counts = live.live_window_users(changes.changes_from_messages(stream(spark, root)), watermark=watermark)
        live.start_upserts(counts, TableStore(scratch), f"t{watermark}", f"{scratch}/ckpt {watermark}", trigger=DRAIN).awaitTermination()
        assert bag(live.read_edit_wars(spark, TableStore(scratch), f"t{watermark}").collect()) == bag(wars.collect())


def test_live_suspicious_and_reverts_equal_batch(spark, landed, scratch):
    root, log = landed
    edit_rows = changes.edit_events(changes.changes_from_messages(log))
    flagged = live.live_suspicious_edits(changes.changes_from_messages(stream(spark, root)))
    live.write_stream(flagged, TableStore(scratch), "sus", f"{scratch}/sus-ckpt", trigger=DRAIN).awaitTermination()
    assert bag(spark.read.parquet(f"{scratch}/sus").collect()) == bag(edits.suspicious_edits(edit_rows).collect())

    store = TableStore(f"{scratch}/rev")
    start_live_reverts(stream(spark, root), store, f"{scratch}/rev-ckpt", trigger=DRAIN).awaitTermination()
    assert bag(read_live_reverts(spark, store).collect()) == bag(edits.reverts(edit_rows).collect())


def test_write_stream_to_named_table(spark, landed, scratch):
    root, log = landed
    store = TableStore(f"{scratch}/store")
    raw = changes.raw_events(changes.changes_from_messages(stream(spark, root)))
    live.write_stream(raw, store, "raw_events", f"{scratch}/ckpt", trigger=DRAIN).awaitTermination()
    assert bag(store.read(spark, "raw_events").collect()) == bag(changes.raw_events(changes.changes_from_messages(log)).collect())


def test_live_reverts_with_out_of_order_batches(spark, data_root, scratch):
    log = read_message_log(spark, f"{data_root}/sf0.01/messages.parquet")
    # Interleaved portions: every later batch holds edits older than ones already stored.
    portion = F.pmod(F.xxhash64("partition", "offset"), F.lit(4))
    for i in range(4):
        log.where(portion == i).coalesce(1).write.parquet(f"{scratch}/landing/p{i}")
    store = TableStore(f"{scratch}/rev")
    ckpt = f"{scratch}/ckpt"
    q = start_live_reverts(stream(spark, f"{scratch}/landing"), store, ckpt, chunk_seconds=60, trigger=DRAIN)
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    edit_rows = changes.edit_events(changes.changes_from_messages(log))
    want = bag(edits.reverts(edit_rows).collect())
    assert bag(read_live_reverts(spark, store).collect()) == want
    # Replaying the last batch leaves the result unchanged.
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    start_live_reverts(stream(spark, f"{scratch}/landing"), store, ckpt, chunk_seconds=60, trigger=DRAIN).awaitTermination()
    assert bag(read_live_reverts(spark, store).collect()) == want


def test_preview_holds_every_row_of_every_batch(spark, landed, scratch, capsys):
    from wikipulse.streaming.preview import read_preview, start_preview

    root, log = landed
    start_preview(stream(spark, root), scratch, trigger=DRAIN).awaitTermination()
    lines = read_preview(spark, scratch).collect()
    counts = Counter(r.preview_batch for r in lines)
    printed = capsys.readouterr().out
    assert len(counts) >= 3 and all(f"Batch {b}: {n} changes" in printed for b, n in counts.items()) and "|-- log_action" in printed
    want = changes.changes_from_messages(log).select("id", "raw_json").collect()
    assert Counter((x["id"], x["raw_json"]) for x in (json.loads(r.value) for r in lines)) == Counter(map(tuple, want))


def test_resume_on_an_empty_log(spark, data_root, scratch):
    from wikipulse.streaming.resume import resume_ingest_after_stop

    spark.read.parquet(f"{data_root}/sf0.001/messages.parquet").limit(0).write.parquet(f"{scratch}/messages.parquet")
    assert resume_ingest_after_stop(spark, scratch).isEmpty()


def test_second_checkpoint_on_one_store(spark, landed, scratch):
    root, log = landed
    ddl = "wiki string, event_count bigint"
    store = TableStore(scratch)
    # The first run has more batches than the second, whose counts must still win.
    for name, files, size in (("a", f"{root}/*", 1), ("b", f"{root}/*", 100)):
        source = read_message_stream(spark, files, max_files_per_trigger=size)
        counts = live.live_wiki_counts(changes.changes_from_messages(source))
        if name == "b":
            counts = counts.withColumn("event_count", F.col("event_count") * 2)
        live.start_upserts(counts, store, "t", f"{scratch}/{name}", trigger=DRAIN).awaitTermination()
    want = activity.wiki_counts(changes.base_events(changes.changes_from_messages(log)))
    want = want.withColumn("event_count", F.col("event_count") * 2)
    assert bag(live.read_upserts(spark, store, "t", ["wiki"], ddl).collect()) == bag(want.collect())

    for i in range(3):
        start_live_reverts(stream(spark, f"{root}/p{i}"), store, f"{scratch}/rev{i}", trigger=DRAIN).awaitTermination()
    edit_rows = changes.edit_events(changes.changes_from_messages(log))
    assert bag(read_live_reverts(spark, store).collect()) == bag(edits.reverts(edit_rows).collect())


def distinct(log):
    return changes.changes_from_messages(log.dropDuplicates(["partition", "offset"]))


def forget_last_commit(checkpoint):
    """Leave the checkpoint as a crash would that came after a batch was written and before it was committed."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_watermarked_trending_emits_closed_windows(spark, landed, scratch):
    root, log = landed
    out = live.live_trending_watermarked(changes.changes_from_messages(stream(spark, root)), delay="15 minutes")
    live.write_stream(out, TableStore(scratch), "tw", f"{scratch}/tw-ckpt", trigger=DRAIN).awaitTermination()
    got = bag(spark.read.parquet(f"{scratch}/tw").collect())
    # Portions arrive in log-time order, so nothing is late; a window is emitted once
    # the watermark (newest time seen minus the delay) has passed its end.
    newest = log.agg(F.max("timestamp")).first()[0]
    import datetime as dt

    closed = newest - dt.timedelta(minutes=15)
    batch = windows.trending_pages(changes.base_events(changes.changes_from_messages(log))).collect()
    want = bag(r for r in batch if r.window_start + dt.timedelta(minutes=10) <= closed)
    assert got == want
    assert got


def test_compacted_upserts_read_the_same(spark, landed, scratch):
    root, log = landed
    store = TableStore(f"{scratch}/wiki")
    ddl = "wiki string, event_count bigint"
    ckpt = f"{scratch}/ckpt"
    first = live.live_wiki_counts(changes.changes_from_messages(read_message_stream(spark, f"{root}/p0")))
    live.start_upserts(first, store, "t", ckpt, trigger=DRAIN).awaitTermination()
    covered = live.compact_upserts(spark, store, "t", ["wiki"], ddl)
    assert covered is not None
    assert live.compact_upserts(spark, store, "t", ["wiki"], ddl) == covered
    # The stream goes on over the whole landing folder; reads combine snapshot and newer batches.
    rest = live.live_wiki_counts(changes.changes_from_messages(stream(spark, root)))
    live.start_upserts(rest, store, "t", ckpt, trigger=DRAIN).awaitTermination()
    base = changes.base_events(changes.changes_from_messages(log))
    assert bag(live.read_upserts(spark, store, "t", ["wiki"], ddl).collect()) == bag(activity.wiki_counts(base).collect())
    later = live.compact_upserts(spark, store, "t", ["wiki"], ddl)
    assert later > covered
    assert bag(live.read_upserts(spark, store, "t", ["wiki"], ddl).collect()) == bag(activity.wiki_counts(base).collect())


def test_live_reverts_compaction(spark, data_root, scratch):
    from wikipulse.streaming.reverts import compact_live_reverts

    log = read_message_log(spark, f"{data_root}/sf0.001/messages.parquet")
    portion = F.pmod(F.xxhash64("partition", "offset"), F.lit(4))
    store = TableStore(f"{scratch}/rev")
    ckpt = f"{scratch}/ckpt"
    for i in range(2):
        log.where(portion == i).coalesce(1).write.parquet(f"{scratch}/landing/p{i}")
    start_live_reverts(stream(spark, f"{scratch}/landing"), store, ckpt, chunk_seconds=600, trigger=DRAIN).awaitTermination()
    covered = compact_live_reverts(spark, store)
    assert covered[0] is not None and covered[1] is not None
    # Later (and out-of-order) portions arrive after the compaction.
    for i in range(2, 4):
        log.where(portion == i).coalesce(1).write.parquet(f"{scratch}/landing/p{i}")
    start_live_reverts(stream(spark, f"{scratch}/landing"), store, ckpt, chunk_seconds=600, trigger=DRAIN).awaitTermination()
    want = bag(edits.reverts(changes.edit_events(changes.changes_from_messages(log))).collect())
    assert bag(read_live_reverts(spark, store).collect()) == want
    compact_live_reverts(spark, store)
    assert bag(read_live_reverts(spark, store).collect()) == want


def test_half_written_snapshots_do_not_hide_rows(spark, scratch):
    store = TableStore(scratch)
    rows = spark.createDataFrame([("a", 1, 0), ("b", 2, 1)], "k string, n int, _batch bigint")
    store.write(rows.withColumnRenamed("_batch", live.UPSERT_BATCH), "log", partition_by=[live.UPSERT_BATCH])
    Path(scratch, "log_snapshots", "upto=1").mkdir(parents=True)
    for _ in range(2):
        assert live.read_upserts(spark, store, "log", ["k"], "k string, n int").count() == 2
        assert live.compact_upserts(spark, store, "log", ["k"], "k string, n int") == 1
    assert live.latest_snapshot(spark, store, "log") == 1
