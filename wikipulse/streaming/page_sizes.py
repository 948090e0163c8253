"""The latest revision and size of every page, started from stored history and kept up by the message stream.

Each micro-batch adds one row for each page that it touches, its latest revision there, to a log partitioned by version;
a replayed batch replaces its own.  What is true of a page follows from its greatest revision number alone, so neither late
nor repeated messages, nor the order and size of batches, change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikipulse.operators.changes import changes_from_messages
from wikipulse.operators.pages import latest_revisions
from wikipulse.sources.tables import TableStore
from wikipulse.streaming.live import UPSERT_BATCH, first_version, read_versions, snapshot_versions

TABLE = "page_sizes"
DDL = "wiki string, title string, revision bigint, size int, user string, edited_at timestamp"
HISTORY = -1


def _save(pages: DataFrame, store: TableStore, version: int) -> None:
    rows = pages.withColumn(UPSERT_BATCH, F.lit(version).cast("bigint"))
    store.write(rows, TABLE, mode="overwrite", partition_by=[UPSERT_BATCH], options={"partitionOverwriteMode": "dynamic"})


def save_page_history(edits: DataFrame, store: TableStore) -> None:
    """Save the page table of stored edits; saving it again replaces it."""
    revisions = edits.select("wiki", "title", F.col("revision_new").alias("revision"), F.col("new_length").alias("size"), "user", F.col("event_time").alias("edited_at"))
    _save(latest_revisions(revisions), store, HISTORY)


def start_page_sizes(messages: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the page table up to date with the edits and new pages of a message stream."""
    first = first_version(messages.sparkSession, store, TABLE, checkpoint)

    def update(batch: DataFrame, batch_id: int) -> None:
        changes = changes_from_messages(batch).where("type in ('edit', 'new')")
        revisions = changes.select("wiki", "title", F.col("revision.new").alias("revision"), F.col("length.new").alias("size"), "user", F.col("event_time").alias("edited_at"))
        _save(latest_revisions(revisions), store, first + batch_id)

    writer = messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_page_sizes(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row for each page as of now: wiki, title, revision, size, user, edited_at."""
    return latest_revisions(read_versions(spark, store, TABLE, DDL, UPSERT_BATCH))


def compact_page_sizes(spark: SparkSession, store: TableStore) -> int | None:
    """Save the table as of now as a snapshot, from which later reads start."""

    def current(rows: DataFrame) -> DataFrame:
        return latest_revisions(rows).crossJoin(F.broadcast(rows.agg(F.max(UPSERT_BATCH).alias(UPSERT_BATCH))))  # one row

    return snapshot_versions(spark, store, TABLE, DDL, UPSERT_BATCH, current)
