"""The batch analytics job: eight analyses over the stored history, each saved as a table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators import activity, clustering, edits, keys, windows
from wikipulse.sources.tables import TableStore

RESULT_TABLES = (
    "analytics_wiki_counts",
    "analytics_user_activity",
    "analytics_suspicious_edits",
    "analytics_anomalies",
    "analytics_trending",
    "analytics_edit_wars",
    "analytics_reverts",
    "analytics_user_clusters",
)


def analyses(base: DataFrame, edit_rows: DataFrame) -> dict[str, DataFrame]:
    """The seven non-iterative result tables as lazy DataFrames, with default parameters.

    Clustering is left out: its fit runs actions, so it is built when it is saved.
    """
    return {
        "analytics_wiki_counts": activity.wiki_counts(base),
        "analytics_user_activity": activity.user_activity(base),
        "analytics_suspicious_edits": edits.suspicious_edits(edit_rows),
        "analytics_anomalies": edits.size_anomalies(edit_rows),
        "analytics_trending": windows.trending_pages(base),
        "analytics_edit_wars": windows.edit_wars(base),
        "analytics_reverts": edits.reverts(edit_rows),
    }


def run_analytics(
    spark: SparkSession,
    base: DataFrame,
    edit_rows: DataFrame,
    store: TableStore,
    since: datetime | str | None = None,
    until: datetime | str | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Recompute the eight analyses, overwrite their tables and return ``table_name, row_count``.

    Both inputs are restricted to ``since <= event_time < until`` first (pushed
    into the scans), narrowed to the columns the analyses read, persisted and
    materialised, so each stored table is read once however many analyses use
    it.  The eight saves are independent, so up to ``parallel`` of them run as
    concurrent Spark jobs, which keeps executors busy through each job's small
    tail stages.  Every result is a full recomputation, so it overwrites its
    table and a rerun leaves the same rows.  Clusters are numbered by ascending
    centre.
    """
    base_in = keys.events_in_range(base, since, until).select("event_time", "title", "user", "wiki", "bot")
    edits_in = keys.events_in_range(edit_rows, since, until)
    base_in = base_in.persist(StorageLevel.MEMORY_AND_DISK)
    edits_in = edits_in.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Fill both caches before the concurrent jobs, so no two of them scan the same input.
        base_in.count()
        edits_in.count()
        lazy = analyses(base_in, edits_in)

        def save(name: str) -> tuple[str, int]:
            frame = clustering.user_clusters(edits_in) if name == "analytics_user_clusters" else lazy[name]
            store.write(frame, name, mode="overwrite")
            return name, store.read(spark, name).count()

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            counts = list(pool.map(save, RESULT_TABLES))
    finally:
        base_in.unpersist()
        edits_in.unpersist()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def first_day(df: DataFrame, time_col: str = "event_time") -> tuple[datetime | None, datetime | None]:
    """The UTC day holding the earliest event, as ``(since, until)``; a one-row aggregate."""
    day = F.floor(F.unix_seconds(F.min(time_col)) / 86400) * 86400
    row = df.agg(F.timestamp_seconds(day).alias("since"), F.timestamp_seconds(day + 86400).alias("until")).first()
    if row is None or row["since"] is None:
        return None, None
    return row["since"], row["until"]
