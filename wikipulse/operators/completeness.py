"""What got lost: messages missing from the log, and edits that reached only one of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_offsets(messages: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Runs of offsets that no message has: partition, first_missing, last_missing, missing, time_before, time_after.

    A log partition is compared neighbour by neighbour in chunks of ``chunk`` offsets, and between chunks by their first
    and last messages alone, so no task sorts a whole partition.  Repeated messages leave no gap.
    """
    rows = messages.select("partition", "offset", "timestamp", F.floor(F.col("offset") / chunk).alias("chunk"))
    inside = Window.partitionBy("partition", "chunk").orderBy("offset")
    neighbours = rows.select("partition", "offset", "timestamp", F.lag("offset").over(inside).alias("before"), F.lag("timestamp").over(inside).alias("time_before"))
    ends = rows.groupBy("partition", "chunk").agg(
        F.min("offset").alias("offset"), F.min_by("timestamp", "offset").alias("timestamp"), F.max("offset").alias("last"), F.max_by("timestamp", "offset").alias("last_time"))
    between = Window.partitionBy("partition").orderBy("chunk")
    borders = ends.select("partition", "offset", "timestamp", F.lag("last").over(between).alias("before"), F.lag("last_time").over(between).alias("time_before"))
    missing = F.col("offset") - F.col("before") - 1
    return neighbours.union(borders).where(missing > 0).select(
        "partition", (F.col("before") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"), missing.alias("missing"), "time_before", F.col("timestamp").alias("time_after"))


def lost_edits(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that only one table has: event_time, wiki, title, user, missing_from, rows.

    The four columns identify an edit, null equal to null.  Both tables are counted in one aggregate.
    """
    key = ["event_time", "wiki", "title", "user"]
    both = base.where("type = 'edit'").select(*key, F.lit(1).alias("in_base"), F.lit(0).alias("in_edit")).union(edits.select(*key, F.lit(0), F.lit(1)))
    counts = both.groupBy(key).agg(F.sum("in_base").alias("in_base"), F.sum("in_edit").alias("in_edit")).where("in_base = 0 or in_edit = 0")
    absent = F.when(F.col("in_base") == 0, "events_base").otherwise("events_edit")
    return counts.select(*key, absent.alias("missing_from"), (F.col("in_base") + F.col("in_edit")).alias("rows"))


MISSING_OFFSETS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM messages),
     n AS (SELECT *, lead("offset") OVER w AS next_offset, lead("timestamp") OVER w AS next_time FROM m WINDOW w AS (PARTITION BY "partition" ORDER BY "offset"))
SELECT "partition", "offset" + 1 AS first_missing, next_offset - 1 AS last_missing, next_offset - "offset" - 1 AS missing,
       "timestamp" AS time_before, next_time AS time_after
FROM n WHERE next_offset > "offset" + 1
"""
LOST_EDITS_SQL = """
WITH b AS (SELECT event_time, wiki, title, "user", count(*) AS rows FROM events_base WHERE type = 'edit' GROUP BY ALL),
     e AS (SELECT event_time, wiki, title, "user", count(*) AS rows FROM events_edit GROUP BY ALL),
     k AS (SELECT event_time, wiki, title, "user" FROM b INTERSECT SELECT event_time, wiki, title, "user" FROM e),
     u AS (SELECT event_time, wiki, title, "user", 'events_edit' AS missing_from, rows FROM b
           UNION ALL SELECT event_time, wiki, title, "user", 'events_base', rows FROM e)
SELECT * FROM u WHERE NOT EXISTS (
  SELECT 1 FROM k WHERE k.event_time IS NOT DISTINCT FROM u.event_time AND k.wiki IS NOT DISTINCT FROM u.wiki
  AND k.title IS NOT DISTINCT FROM u.title AND k."user" IS NOT DISTINCT FROM u."user")
"""
