"""Edit-size analyses: sizes, suspicious edits, z-score anomalies, previous sizes, reverts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.sizes import size_change, size_diff
from wikipulse.operators.ordering import with_previous
from wikipulse.schemas import EDIT_COLUMNS


def edit_sizes(edits: DataFrame) -> DataFrame:
    """Every edit plus ``size_diff`` = |new_length - old_length| as bigint (null if a length is)."""
    return edits.withColumn("size_diff", size_diff())


def suspicious_edits(edits: DataFrame, threshold: int = 5000) -> DataFrame:
    """Edits adding or removing strictly more than ``threshold`` bytes.

    The filter is on a derived column, so it runs right after the scan in the
    same codegen stage; only the five output columns and the two lengths are read.
    """
    return (
        edit_sizes(edits)
        .where(F.col("size_diff") > threshold)
        .select("wiki", "event_time", "title", "user", "size_diff")
    )


def edit_size_stats(edits: DataFrame) -> DataFrame:
    """One row: ``mean`` and sample ``std`` of the non-null size changes (nulls when too few)."""
    return edit_sizes(edits).agg(
        F.avg("size_diff").cast("double").alias("mean"), F.stddev_samp("size_diff").cast("double").alias("std")
    )


def size_anomalies(edits: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Edits whose size change lies more than ``threshold`` standard deviations above the mean.

    The global statistics are a one-row aggregate broadcast into the scan of the
    edits (one row is a proven size bound), so the plan stays lazy and needs no
    driver round trip.  A zero deviation is replaced by 1; a null one (fewer
    than two sizes) flags nothing.
    """
    stats = edit_size_stats(edits)
    sized = edit_sizes(edits).select("wiki", "event_time", "title", "user", "size_diff")
    scale = F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std"))
    return (
        sized.crossJoin(F.broadcast(stats))
        .withColumn("z_score", (F.col("size_diff") - F.col("mean")) / scale)
        .where(F.col("z_score") > threshold)
        .select("wiki", "event_time", "title", "user", "z_score")
    )


def _page_order(page_key: Sequence[str]) -> list[str]:
    """Order of edits within a page: time, then the identifying columns not in the key."""
    return ["event_time", "revision_new"] + [c for c in ("wiki", "user") if c not in page_key]


def previous_edit_size(
    edits: DataFrame, page_key: Sequence[str] = ("title",), chunk_seconds: int = 3600
) -> DataFrame:
    """Every edit plus ``size_diff`` and ``prev_diff``, the size change of the page's preceding edit.

    Edits of a page are ordered by event time, then revision, wiki and user,
    and edits equal in all of those by their remaining columns; there is no
    time limit on the predecessor.
    """
    sized = edit_sizes(edits)
    return with_previous(
        sized, page_key, _page_order(page_key), ["size_diff"], "event_time", chunk_seconds, prefix="prev_"
    ).withColumnRenamed("prev_size_diff", "prev_diff")


def reverts(
    edits: DataFrame,
    tolerance: int = 50,
    page_key: Sequence[str] = ("title",),
    opposite_sign: bool = False,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Likely reverts: edits whose size change is within ``tolerance`` bytes of the previous edit's.

    A heuristic: by default direction, user and revision ids are ignored, so the
    first edit of a page never qualifies and +100 after +120 does.  With
    ``opposite_sign`` the two changes must also point in opposite directions.
    """
    sized = edits.withColumn("_change", size_change()).withColumn("size_diff", F.abs(F.col("_change")))
    with_prev = with_previous(
        sized, page_key, _page_order(page_key), ["size_diff", "_change"], "event_time", chunk_seconds, prefix="prev"
    )
    cond = (
        F.col("size_diff").isNotNull()
        & F.col("prevsize_diff").isNotNull()
        & (F.abs(F.col("size_diff") - F.col("prevsize_diff")) < tolerance)
    )
    if opposite_sign:
        cond = cond & (
            ((F.col("_change") > 0) & (F.col("prev_change") < 0)) | ((F.col("_change") < 0) & (F.col("prev_change") > 0))
        )
    return with_prev.where(cond).select(
        *EDIT_COLUMNS, "size_diff", F.col("prevsize_diff").alias("prev_diff")
    )


# Reference SQL over the stored edit table.
_SIZE = "abs(CAST(new_length AS BIGINT) - CAST(old_length AS BIGINT))"
SUSPICIOUS_EDITS_SQL = f"""
SELECT wiki, event_time, title, "user", {_SIZE} AS size_diff FROM events_edit WHERE {_SIZE} > 5000
"""
EDIT_SIZE_STATS_SQL = f"""
SELECT CAST(avg({_SIZE}) AS DOUBLE) AS mean, CAST(stddev_samp({_SIZE}) AS DOUBLE) AS std FROM events_edit
"""
SIZE_ANOMALIES_SQL = f"""
WITH s AS (SELECT avg({_SIZE}) AS m, stddev_samp({_SIZE}) AS sd FROM events_edit)
SELECT wiki, event_time, title, "user",
       ({_SIZE} - s.m) / (CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END) AS z_score
FROM events_edit, s
WHERE ({_SIZE} - s.m) / (CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END) > 3
"""
EDIT_SIZES_SQL = f"SELECT *, {_SIZE} AS size_diff FROM events_edit"
_TIES = "old_length NULLS FIRST, new_length NULLS FIRST, revision_old NULLS FIRST"
_BY_TITLE = (
    "PARTITION BY title ORDER BY event_time NULLS FIRST, revision_new NULLS FIRST, wiki NULLS FIRST, "
    f"\"user\" NULLS FIRST, {_TIES}"
)
_BY_WIKI_TITLE = (
    f"PARTITION BY wiki, title ORDER BY event_time NULLS FIRST, revision_new NULLS FIRST, \"user\" NULLS FIRST, {_TIES}"
)
PREVIOUS_EDIT_SIZE_SQL = f"""
SELECT *, lag(size_diff) OVER ({_BY_TITLE}) AS prev_diff
FROM (SELECT *, {_SIZE} AS size_diff FROM events_edit)
"""
REVERTS_SQL = f"""
SELECT * FROM ({PREVIOUS_EDIT_SIZE_SQL})
WHERE size_diff IS NOT NULL AND prev_diff IS NOT NULL AND abs(size_diff - prev_diff) < 50
"""
REVERTS_BY_WIKI_SQL = f"""
SELECT * FROM (
  SELECT *, lag(size_diff) OVER ({_BY_WIKI_TITLE}) AS prev_diff
  FROM (SELECT *, {_SIZE} AS size_diff FROM events_edit))
WHERE size_diff IS NOT NULL AND prev_diff IS NOT NULL AND abs(size_diff - prev_diff) < 50
"""
REVERTS_OPPOSITE_SIGN_SQL = f"""
SELECT title, event_time, "user", wiki, old_length, new_length, revision_old, revision_new, size_diff, prev_diff
FROM (
  SELECT *, abs(chg) AS size_diff, abs(lag(chg) OVER ({_BY_TITLE})) AS prev_diff,
         lag(chg) OVER ({_BY_TITLE}) AS prev_chg
  FROM (SELECT *, CAST(new_length AS BIGINT) - CAST(old_length AS BIGINT) AS chg FROM events_edit))
WHERE chg IS NOT NULL AND prev_chg IS NOT NULL AND ((chg > 0 AND prev_chg < 0) OR (chg < 0 AND prev_chg > 0))
  AND abs(size_diff - prev_diff) < 50
"""
