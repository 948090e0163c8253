"""Live aggregates over the message stream, kept as running state under a checkpoint.

Aggregations run in ``update`` mode: after each micro-batch only the keys whose
value changed are emitted, and a ``foreachBatch`` sink appends them to an
upsert log partitioned by version, a number made of the run and the batch (a
replayed batch overwrites its own partition).  The current table is the latest row per key across batches, a
``max_by`` aggregate that combines map-side.  No watermark is set, so no late
row is ever dropped; state grows with the number of keys (wikis, users, page
windows), not with the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikipulse.operators import activity, changes, edits, windows
from wikipulse.operators.keys import latest_by_key
from wikipulse.sources.tables import TableStore, path_exists
from wikipulse.streaming.ingest import run_id

_DYNAMIC = {"partitionOverwriteMode": "dynamic"}
UPSERT_BATCH = "upsert_batch"


def live_wiki_counts(changes_stream: DataFrame) -> DataFrame:
    """Running events per wiki."""
    return activity.wiki_counts(changes.base_events(changes_stream))


def live_user_activity(changes_stream: DataFrame) -> DataFrame:
    """Running events per human user."""
    return activity.user_activity(changes.base_events(changes_stream))


def _base(changes_stream: DataFrame, watermark: str | None) -> DataFrame:
    base = changes.base_events(changes_stream)
    return base.withWatermark("event_time", watermark) if watermark else base


def live_trending_pages(
    changes_stream: DataFrame, window: str = "10 minutes", threshold: int = 5, watermark: str | None = None
) -> DataFrame:
    """Running trending page windows; a count only grows, so a window once over the threshold stays.

    Without ``watermark`` no row is ever dropped and every window's count is kept;
    with one (for example ``"2 hours"``) windows older than the watermark are
    evicted from state and rows arriving later than that are dropped.
    """
    return windows.trending_pages(_base(changes_stream, watermark), window=window, threshold=threshold)


def live_window_users(changes_stream: DataFrame, window: str = "5 minutes", watermark: str | None = None) -> DataFrame:
    """Running events per page, window and user: ``title, window_start, user, events``, the state of live edit wars.

    A window's users are rows of their own, so no state value grows with them, however many edit a page at once; distinct
    users are counted on reading, by :func:`read_edit_wars`.  ``watermark`` bounds the state as in :func:`live_trending_pages`.
    """
    counts = _base(changes_stream, watermark).groupBy("title", F.window("event_time", window).alias("w"), "user").agg(F.count("*").alias("events"))
    return counts.select("title", F.col("w.start").alias("window_start"), "user", "events")


def read_edit_wars(spark: SparkSession, store: TableStore, name: str, user_threshold: int = 3, edit_threshold: int = 8) -> DataFrame:
    """Current edit wars from an upsert log of :func:`live_window_users`."""
    ddl = "title string, window_start timestamp, user string, events bigint"
    return windows.edit_wars_of_users(read_upserts(spark, store, name, ["title", "window_start", "user"], ddl), user_threshold, edit_threshold)


def live_trending_watermarked(
    changes_stream: DataFrame, window: str = "10 minutes", threshold: int = 5, delay: str = "15 minutes"
) -> DataFrame:
    """Trending windows finalised by an event-time watermark (append mode).

    A window is emitted once, when the watermark passes its end, and its state is
    then dropped; rows arriving later than ``delay`` behind the newest event time
    are discarded.  This bounds state by time, at the cost of dropping late rows.
    """
    base = changes.base_events(changes_stream).withWatermark("event_time", delay)
    return windows.trending_pages(base, window=window, threshold=threshold)


RUNS = "_runs"
RUN_VERSIONS = 1 << 40


def first_version(spark: SparkSession, store: TableStore, name: str, checkpoint: str) -> int:
    """The version that a checkpoint's batch 0 has in a versioned log.

    Batch numbers restart with every new checkpoint.  So runs are numbered in the order in which they
    first start on the log, and kept in a table beside it: a later run's versions are higher than all
    of an earlier one's, and a resumed run goes on with its own.  Runs on one log must start one after the other.
    """
    path, run = store.path(name + RUNS), run_id(checkpoint)
    ddl = "run string, number bigint"
    known = {r["run"]: r["number"] for r in spark.read.schema(ddl).parquet(path).collect()} if path_exists(spark, path) else {}
    if run not in known:
        known[run] = max(known.values(), default=-1) + 1
        spark.createDataFrame([(run, known[run])], ddl).coalesce(1).write.mode("append").parquet(path)
    return known[run] * RUN_VERSIONS


def start_upserts(
    aggregate: DataFrame,
    store: TableStore,
    name: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run an aggregation in update mode, appending each batch's changed rows to an upsert log."""
    first = first_version(aggregate.sparkSession, store, name, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(
            batch.withColumn(UPSERT_BATCH, F.lit(first + batch_id).cast("bigint")),
            name,
            mode="overwrite",
            partition_by=[UPSERT_BATCH],
            options=_DYNAMIC,
        )

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


SNAPSHOTS = "_snapshots"


def latest_snapshot(spark: SparkSession, store: TableStore, name: str) -> int | None:
    """The last batch covered by a complete compacted snapshot of a versioned log, if any.

    Spark marks a folder with ``_SUCCESS`` once all of it is written; one without the mark is still being
    written, or was given up, and doesn't count.
    """
    path = store.path(name + SNAPSHOTS)
    if path is None or not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    covered = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(folder)
        if st.isDirectory()
        and st.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(covered) if covered else None


def read_versions(spark: SparkSession, store: TableStore, name: str, ddl: str, version: str) -> DataFrame:
    """Rows of a log partitioned by ``version`` still needed to answer it: the newest snapshot
    plus the versions after it (a partition filter, so covered versions are not even listed)."""
    log = spark.read.format(store.fmt).schema(f"{ddl}, {version} bigint").load(store.path(name))
    covered = latest_snapshot(spark, store, name)
    if covered is None:
        return log
    snapshot = spark.read.format(store.fmt).schema(f"{ddl}, {version} bigint").load(
        f"{store.path(name + SNAPSHOTS)}/upto={covered}"
    )
    return log.where(F.col(version) > covered).unionByName(snapshot)


def snapshot_versions(
    spark: SparkSession, store: TableStore, name: str, ddl: str, version: str, current, partition_by: Sequence[str] = ()
) -> int | None:
    """Write ``current(rows)`` of a versioned log as snapshot ``upto=<last version>``; returns that version.

    Nothing is removed; the snapshot covers only versions already committed, so
    it can run beside a live stream.  A complete snapshot of that version is left as
    it is (it holds the same rows), an incomplete one is replaced.  Returns None for an empty or missing log.
    """
    path = store.path(name)
    if path is None or not path_exists(spark, path):
        return None
    rows = read_versions(spark, store, name, ddl, version)
    last = rows.agg(F.max(version)).first()[0]
    if last is None:
        return None
    if latest_snapshot(spark, store, name) == last:
        return int(last)
    current(rows.where(F.col(version) <= last)).write.format(store.fmt).mode("overwrite").partitionBy(*partition_by).save(
        f"{store.path(name + SNAPSHOTS)}/upto={last}"
    )
    return int(last)


def read_upserts(spark: SparkSession, store: TableStore, name: str, keys: Sequence[str], ddl: str) -> DataFrame:
    """Current value per key of an upsert log: the row of the latest batch."""
    path = store.path(name)
    if path is not None and not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    rows = read_versions(spark, store, name, ddl, UPSERT_BATCH)
    return latest_by_key(rows, keys, UPSERT_BATCH).drop(UPSERT_BATCH)


def compact_upserts(spark: SparkSession, store: TableStore, name: str, keys: Sequence[str], ddl: str) -> int | None:
    """Snapshot the current value of every key of an upsert log, so reads skip the batches it covers."""
    return snapshot_versions(
        spark, store, name, ddl, UPSERT_BATCH, lambda rows: latest_by_key(rows, keys, UPSERT_BATCH)
    )


def write_stream(
    stream: DataFrame, store: TableStore, name: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream to a named table of a store under its own checkpoint.

    File stores use Spark's file sink (exactly-once through its own log);
    connector stores (``root=None``) get the table name in their options.
    """
    writer = stream.writeStream.format(store.fmt).outputMode("append").option("checkpointLocation", checkpoint)
    path = store.path(name)
    writer = writer.option("path", path) if path else writer.options(**store.options_for(name))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def live_suspicious_edits(changes_stream: DataFrame, threshold: int = 5000) -> DataFrame:
    """Stateless: flag edits changing a page by more than ``threshold`` bytes as they arrive."""
    return edits.suspicious_edits(changes.edit_events(changes_stream), threshold)
