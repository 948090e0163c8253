"""Tumbling-window counts per page: trending pages and edit wars.

Windows are epoch-aligned and half-open, ``[start, start + width)``; rows with
a null time drop out.  A page is its exact title by default, so equal titles on
different wikis merge; pass ``page_key=("wiki", "title")`` to keep them apart.
Every event type counts, bots and repeated rows included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.text import nfc
from wikipulse.operators.activity import distinct_users_approx


def _windowed(base: DataFrame, page_key: Sequence[str], width: str):
    return base.groupBy(*page_key, F.window("event_time", width).alias("w"))


def trending_pages(
    base: DataFrame, window: str = "10 minutes", threshold: int = 5, page_key: Sequence[str] = ("title",)
) -> DataFrame:
    """Page windows with more than ``threshold`` events: page key, ``window_start, edit_count``."""
    counts = _windowed(base, page_key, window).agg(F.count(F.lit(1)).alias("edit_count"))
    return counts.where(F.col("edit_count") > threshold).select(
        *page_key, F.col("w.start").alias("window_start"), "edit_count"
    )


def edit_wars(
    base: DataFrame,
    window: str = "5 minutes",
    user_threshold: int = 3,
    edit_threshold: int = 8,
    page_key: Sequence[str] = ("title",),
    approx_rsd: float | None = None,
) -> DataFrame:
    """Page windows with more than ``user_threshold`` distinct users and ``edit_threshold`` events.

    ``unique_users`` counts distinct non-null users exactly; a null user still
    counts as an event.  With ``approx_rsd`` the distinct count is an estimate with at
    most that relative deviation, from a sketch that lists its users while they are few:
    it saves the exact count's second shuffle, and small windows stay small and exact.
    """
    if approx_rsd is None:
        users = F.count_distinct("user")
    else:
        users = distinct_users_approx(approx_rsd)
    agg = _windowed(base, page_key, window).agg(
        users.cast("bigint").alias("unique_users"), F.count(F.lit(1)).alias("total_edits")
    )
    return agg.where((F.col("unique_users") > user_threshold) & (F.col("total_edits") > edit_threshold)).select(
        *page_key, F.col("w.start").alias("window_start"), "unique_users", "total_edits"
    )


def edit_wars_of_users(counts: DataFrame, user_threshold: int = 3, edit_threshold: int = 8) -> DataFrame:
    """Edit wars from counts per page, window and user, ``title, window_start, user, events``, which can be kept and added up."""
    per_window = counts.groupBy("title", "window_start").agg(F.count_distinct("user").alias("unique_users"), F.sum("events").alias("total_edits"))
    return per_window.where((F.col("unique_users") > user_threshold) & (F.col("total_edits") > edit_threshold))


# Reference SQL: epoch-aligned buckets computed from microseconds since the epoch.
TRENDING_PAGES_SQL = """
SELECT title, to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start, COUNT(*) AS edit_count
FROM events_base WHERE event_time IS NOT NULL
GROUP BY title, epoch_us(event_time) // 600000000
HAVING COUNT(*) > 5
"""
TRENDING_PAGES_BY_WIKI_SQL = """
SELECT wiki, title, to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start,
       COUNT(*) AS edit_count
FROM events_base WHERE event_time IS NOT NULL
GROUP BY wiki, title, epoch_us(event_time) // 600000000
HAVING COUNT(*) > 5
"""
EDIT_WARS_SQL = """
SELECT title, to_timestamp((epoch_us(event_time) // 300000000) * 300) AS window_start,
       COUNT(DISTINCT "user") AS unique_users, COUNT(*) AS total_edits
FROM events_base WHERE event_time IS NOT NULL
GROUP BY title, epoch_us(event_time) // 300000000
HAVING COUNT(DISTINCT "user") > 3 AND COUNT(*) > 8
"""
EDIT_WARS_BY_WIKI_SQL = """
SELECT wiki, title, to_timestamp((epoch_us(event_time) // 300000000) * 300) AS window_start,
       COUNT(DISTINCT "user") AS unique_users, COUNT(*) AS total_edits
FROM events_base WHERE event_time IS NOT NULL
GROUP BY wiki, title, epoch_us(event_time) // 300000000
HAVING COUNT(DISTINCT "user") > 3 AND COUNT(*) > 8
"""


def trending_pages_normalized(base: DataFrame, window: str = "10 minutes", threshold: int = 5) -> DataFrame:
    """Trending pages with titles compared in NFC form: ``title, window_start, edit_count``.

    Events are first counted per raw title and window (a map-side combined
    aggregate), and only the titles of those counts are normalised.  Counts of
    spellings of one page are then added up before the threshold applies.
    """
    raw = _windowed(base, ("title",), window).agg(F.count(F.lit(1)).alias("n"))
    mapped = raw.select(nfc(F.col("title")).alias("title"), "w", "n")
    merged = mapped.groupBy("title", "w").agg(F.sum("n").cast("bigint").alias("edit_count"))
    return merged.where(F.col("edit_count") > threshold).select(
        "title", F.col("w.start").alias("window_start"), "edit_count"
    )


def edit_wars_normalized(
    base: DataFrame, window: str = "5 minutes", user_threshold: int = 3, edit_threshold: int = 8
) -> DataFrame:
    """Edit wars with titles compared in NFC form: ``title, window_start, unique_users, total_edits``.

    Events are first reduced to one row per (raw title, window, user) with its
    count, then mapped to the NFC title and reduced per (NFC title, window, user),
    so a user editing both spellings of a page counts once.  The distinct count
    stays exact; a null user counts as an event but not as a user.
    """
    per_user = base.groupBy("title", F.window("event_time", window).alias("w"), "user").agg(
        F.count(F.lit(1)).alias("n")
    )
    mapped = per_user.select(nfc(F.col("title")).alias("title"), "w", "user", "n")
    merged = mapped.groupBy("title", "w", "user").agg(F.sum("n").alias("n"))
    wars = merged.groupBy("title", "w").agg(
        F.count("user").alias("unique_users"), F.sum("n").cast("bigint").alias("total_edits")
    )
    return wars.where((F.col("unique_users") > user_threshold) & (F.col("total_edits") > edit_threshold)).select(
        "title", F.col("w.start").alias("window_start"), "unique_users", "total_edits"
    )
