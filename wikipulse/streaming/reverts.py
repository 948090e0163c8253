"""Live likely-revert detection that stays exact when edits arrive late.

A late edit can land between two stored edits of its page and change which edit
precedes which, so a revert decision is only final against the page's whole
ordered history.  The state is that history plus a small summary, kept as
tables beside the checkpoint, at the granularity of the batch operator:
pages cut into time chunks (one hour by default).

* ``live_edit_history``: every routed edit, laid out by ``(event_date, edit_batch)``;
* ``live_chunk_summary``: per (page, chunk) the size change of its last edit,
  as an upsert log by ``summary_batch``, split by a hash of the page so that a
  batch reads only the parts that hold its pages;
* ``live_reverts``: the revert rows of each (page, chunk), as versions by
  ``result_batch``, each version with a marker row so that a chunk whose reverts
  all vanished is replaced too.

A micro-batch touches some (page, chunk) pairs.  Only those chunks, and for each
the page's next non-empty chunk (whose first edit may have a new predecessor),
are recomputed: their rows are read from the history by day (partition pruning)
and a semi-join, their predecessors inside a chunk come from ``lag``, and a
chunk's first edit takes the last edit of the previous chunk from the summary.
The work per batch therefore follows the batch, not the history, even for a
page that receives a large share of all edits.  Every write overwrites only
the batch's own partitions, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikipulse.functions.time import utc_date
from wikipulse.operators import changes, edits
from wikipulse.operators.keys import latest_by_key
from wikipulse.operators.ordering import apply_carry, chunk_keys, chunk_last, full_order, lag_in_chunks
from wikipulse.schemas import EDIT_COLUMNS, TABLE_DDL
from wikipulse.sources.tables import TableStore, path_exists
from wikipulse.streaming.live import first_version, read_versions, snapshot_versions

HISTORY = "live_edit_history"
SUMMARY = "live_chunk_summary"
RESULTS = "live_reverts"
PAGE = ("title",)
ORDER = ("event_time", "revision_new", "wiki", "user")
_DYNAMIC = {"partitionOverwriteMode": "dynamic"}
_KEYS = ["_k0", "_n0", "_chunk"]
_REVERT_DDL = f"{TABLE_DDL['events_edit']}, size_diff bigint, prev_diff bigint"
_HISTORY_DDL = f"{TABLE_DDL['events_edit']}, event_date date, edit_batch bigint"
_SUMMARY_DDL = "_k0 string, _n0 boolean, _chunk bigint, _last struct<size_diff: bigint>, page_bucket int"
#: Parts of the summary.  More of them leave less to read for a small batch, and more files.
PAGE_BUCKETS = 16
_RESULT_DDL = f"{_REVERT_DDL}, _k0 string, _n0 boolean, _chunk bigint, is_marker boolean"


def _read(spark: SparkSession, store: TableStore, name: str, ddl: str) -> DataFrame:
    path = store.path(name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.format(store.fmt).schema(ddl).load(path)


def _on_days(df: DataFrame, days: list) -> DataFrame:
    cond = F.col("event_date").isin([d for d in days if d is not None])
    if any(d is None for d in days):
        cond = cond | F.col("event_date").isNull()
    return df.where(cond)


def _page_bucket():
    return F.pmod(F.xxhash64("_k0"), F.lit(PAGE_BUCKETS)).cast("int")


def _chunk_day(chunk_seconds: int):
    day = F.when(F.col("_chunk") >= 0, F.floor(F.col("_chunk") * F.lit(chunk_seconds) / 86400).cast("int"))
    return F.date_from_unix_date(day)


def update_reverts(
    batch: DataFrame, batch_id: int, spark: SparkSession, store: TableStore, chunk_seconds: int, tolerance: int
) -> None:
    """Fold one micro-batch of message rows into the state and refresh the affected chunks."""
    sized = edits.edit_sizes(changes.edit_events(changes.changes_from_messages(batch)))
    order = full_order(sized.columns, PAGE, ORDER)
    keyed, key_names = chunk_keys(sized, PAGE, "event_time", chunk_seconds)
    stamp = F.lit(batch_id).cast("bigint")
    cached: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        cached.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return cached[-1]

    try:
        # 1. Append the batch's edits to the history.
        new = keep(keyed.withColumn("event_date", utc_date(F.col("event_time"))))
        store.write(
            new.select(*EDIT_COLUMNS, "event_date", stamp.alias("edit_batch")),
            HISTORY, mode="overwrite", partition_by=["event_date", "edit_batch"], options=_DYNAMIC,
        )
        touched = new.select(*_KEYS, "event_date").distinct()
        # The days one batch spans: a handful of values.
        days = [r[0] for r in touched.select("event_date").distinct().collect()]
        if not days:
            return
        history = edits.edit_sizes(_read(spark, store, HISTORY, _HISTORY_DDL))

        def chunk_rows(on_days, wanted):
            rows, _ = chunk_keys(_on_days(history, on_days).drop("edit_batch"), PAGE, "event_time", chunk_seconds)
            return rows.join(wanted, on=_KEYS, how="left_semi")

        # 2. Refresh the last-edit summary of every touched chunk.
        touched_keys = touched.select(*_KEYS)
        store.write(
            chunk_last(chunk_rows(days, touched_keys), key_names, order, ["size_diff"])
            .withColumns({"page_bucket": _page_bucket(), "summary_batch": stamp}).repartition("page_bucket"),
            SUMMARY, mode="overwrite", partition_by=["page_bucket", "summary_batch"], options=_DYNAMIC,
        )

        # 3. For the touched pages' chunks: the previous chunk's last edit and the next chunk.
        pages = touched.select("_k0", "_n0").distinct()
        buckets = [r[0] for r in pages.select(_page_bucket()).distinct().collect()]  # PAGE_BUCKETS at most
        summary = latest_by_key(
            read_versions(spark, store, SUMMARY, _SUMMARY_DDL, "summary_batch").where(F.col("page_bucket").isin(buckets)).join(
                pages, on=["_k0", "_n0"], how="left_semi"
            ),
            _KEYS, "summary_batch",
        ).drop("summary_batch")
        by_page = Window.partitionBy("_k0", "_n0").orderBy("_chunk")
        neighbours = keep(summary.select(
            *_KEYS, F.lag("_last").over(by_page).alias("_carry"), F.lead("_chunk").over(by_page).alias("_next")
        ))

        # 4. Affected chunks: the touched ones and the chunk after each.
        following = (
            neighbours.join(touched_keys, on=_KEYS, how="left_semi")
            .where(F.col("_next").isNotNull())
            .select("_k0", "_n0", F.col("_next").alias("_chunk"))
        )
        affected = keep(touched_keys.unionByName(following).distinct())
        affected_days = [r[0] for r in affected.select(_chunk_day(chunk_seconds).alias("d")).distinct().collect()]

        # 5. Recompute their reverts and write them as a new version, with a marker per chunk.
        lagged = lag_in_chunks(chunk_rows(affected_days, affected), key_names, order, ["size_diff"])
        carried = neighbours.select(*_KEYS, "_carry").join(affected, on=_KEYS, how="left_semi")
        with_prev = apply_carry(lagged, carried, key_names, ["size_diff"], "prev_", [*EDIT_COLUMNS, "size_diff", *_KEYS])
        found = with_prev.where(
            F.col("size_diff").isNotNull()
            & F.col("prev_size_diff").isNotNull()
            & (F.abs(F.col("size_diff") - F.col("prev_size_diff")) < tolerance)
        ).select(
            *EDIT_COLUMNS, "size_diff", F.col("prev_size_diff").alias("prev_diff"), *_KEYS, F.lit(False).alias("is_marker")
        )
        markers = affected.select(
            *[F.lit(None).cast(t).alias(c) for c, t in _columns(_REVERT_DDL)], *_KEYS, F.lit(True).alias("is_marker")
        )
        store.write(
            found.unionByName(markers).withColumn("result_batch", stamp),
            RESULTS, mode="overwrite", partition_by=["result_batch"], options=_DYNAMIC,
        )
    finally:
        for df in cached:
            df.unpersist()


def _columns(ddl: str):
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


def start_live_reverts(
    messages: DataFrame,
    store: TableStore,
    checkpoint: str,
    chunk_seconds: int = 3600,
    tolerance: int = 50,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start live revert detection over a streaming message frame.

    ``chunk_seconds`` must divide a day, so that a chunk never spans two days.
    """
    if 86400 % chunk_seconds:
        raise ValueError("chunk_seconds must divide 86400")
    spark = messages.sparkSession
    first = first_version(spark, store, HISTORY, checkpoint)
    writer = messages.writeStream.foreachBatch(
        lambda df, bid: update_reverts(df, first + bid, spark, store, chunk_seconds, tolerance)
    ).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _newest_versions(log: DataFrame) -> DataFrame:
    """For each (page, chunk), the rows of its newest result version (markers included)."""
    newest = log.groupBy(*_KEYS).agg(F.max("result_batch").alias("result_batch"))
    return log.join(newest, [*_KEYS, "result_batch"])


def read_live_reverts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Current reverts: for each (page, chunk), the rows of its newest version."""
    if not path_exists(spark, store.path(RESULTS)):
        return spark.createDataFrame([], _REVERT_DDL)
    log = read_versions(spark, store, RESULTS, _RESULT_DDL, "result_batch")
    return _newest_versions(log).where(~F.col("is_marker")).select(*[c for c, _ in _columns(_REVERT_DDL)])


def compact_live_reverts(spark: SparkSession, store: TableStore) -> tuple[int | None, int | None]:
    """Snapshot the current chunk summaries and revert results, so later reads skip what they cover.

    Returns the last batch covered in the summary and in the result log.
    """
    summaries = snapshot_versions(
        spark, store, SUMMARY, _SUMMARY_DDL, "summary_batch", lambda rows: latest_by_key(rows, _KEYS, "summary_batch"), ["page_bucket"]
    )
    results = snapshot_versions(spark, store, RESULTS, _RESULT_DDL, "result_batch", _newest_versions)
    return summaries, results
