"""Dashboard data: KPIs over whole result tables, chart panels and bounded display fetches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overview_metrics(wiki_counts: DataFrame, user_activity: DataFrame) -> DataFrame:
    """One row: ``total_events, active_users, wikis`` over the whole result tables.

    Two global aggregates joined as one-row sides; never computed from a display
    sample, so the figures do not stop at the display limit.
    """
    totals = wiki_counts.agg(
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("total_events"),
        F.count(F.lit(1)).alias("wikis"),
    )
    users = user_activity.agg(F.count(F.lit(1)).alias("active_users"))
    return totals.crossJoin(users).select("total_events", "active_users", "wikis")


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int = 200) -> DataFrame:
    """The first ``n`` rows in a fixed order, for display.

    ``orderBy(...).limit(n)`` plans as a top-k: every task keeps its best ``n``
    rows and only those reach the final merge.
    """
    return df.orderBy(*order_by).limit(n)


def top_active_users(user_activity: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` most active human users, ties by user name (null last)."""
    return top_rows(user_activity, [F.col("activity_count").desc(), F.col("user").asc_nulls_last()], n)


def top_trending_windows(trending: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` busiest trending page windows, ties by title (null last) then window start."""
    return top_rows(
        trending,
        [F.col("edit_count").desc(), F.col("title").asc_nulls_last(), F.col("window_start").asc()],
        n,
    )


def panel_wiki_events(wiki_counts: DataFrame) -> DataFrame:
    """Events-per-wiki bar chart: ``wiki, event_count``."""
    return wiki_counts.select("wiki", "event_count")


def panel_trending_titles(trending: DataFrame) -> DataFrame:
    """Trending bar chart: one bar per title, its trending windows' counts summed."""
    return trending.groupBy("title").agg(F.sum("edit_count").cast("bigint").alias("edit_count"))


def panel_edit_war_titles(edit_wars: DataFrame) -> DataFrame:
    """Edit-war chart: ``title, unique_users, total_edits`` per detected war window."""
    return edit_wars.select("title", "unique_users", "total_edits")


def panel_anomalies(anomalies: DataFrame) -> DataFrame:
    """Anomaly table: ``wiki, title, user, z_score``."""
    return anomalies.select("wiki", "title", "user", "z_score")


def dashboard_panels(wiki_counts: DataFrame, trending: DataFrame, edit_wars: DataFrame, anomalies: DataFrame) -> dict:
    """The data behind the four charts, by panel name."""
    return {
        "wiki_events": panel_wiki_events(wiki_counts),
        "trending_titles": panel_trending_titles(trending),
        "edit_war_titles": panel_edit_war_titles(edit_wars),
        "anomalies": panel_anomalies(anomalies),
    }


OVERVIEW_METRICS_SQL = """
SELECT CAST((SELECT COUNT(*) FROM events_base) AS BIGINT) AS total_events,
       (SELECT COUNT(*) FROM (SELECT DISTINCT "user" FROM events_base WHERE bot = FALSE)) AS active_users,
       (SELECT COUNT(*) FROM (SELECT DISTINCT wiki FROM events_base)) AS wikis
"""
TOP_ACTIVE_USERS_SQL = """
SELECT "user", COUNT(*) AS activity_count FROM events_base WHERE bot = FALSE GROUP BY "user"
ORDER BY activity_count DESC, "user" ASC NULLS LAST LIMIT 200
"""
_TRENDING = """
SELECT title, to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start, COUNT(*) AS edit_count
FROM events_base WHERE event_time IS NOT NULL
GROUP BY title, epoch_us(event_time) // 600000000 HAVING COUNT(*) > 5
"""
_EDIT_WARS = """
SELECT title, COUNT(DISTINCT "user") AS unique_users, COUNT(*) AS total_edits
FROM events_base WHERE event_time IS NOT NULL
GROUP BY title, epoch_us(event_time) // 300000000
HAVING COUNT(DISTINCT "user") > 3 AND COUNT(*) > 8
"""
_SIZE = "abs(CAST(new_length AS BIGINT) - CAST(old_length AS BIGINT))"
PANEL_WIKI_EVENTS_SQL = "SELECT wiki, COUNT(*) AS event_count FROM events_base GROUP BY wiki"
PANEL_TRENDING_TITLES_SQL = f"SELECT title, CAST(SUM(edit_count) AS BIGINT) AS edit_count FROM ({_TRENDING}) GROUP BY title"
PANEL_EDIT_WAR_TITLES_SQL = _EDIT_WARS
PANEL_ANOMALIES_SQL = f"""
WITH s AS (SELECT avg({_SIZE}) AS m, stddev_samp({_SIZE}) AS sd FROM events_edit)
SELECT wiki, title, "user", ({_SIZE} - s.m) / (CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END) AS z_score
FROM events_edit, s
WHERE ({_SIZE} - s.m) / (CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END) > 3
"""
TOP_TRENDING_WINDOWS_SQL = f"""
SELECT * FROM ({_TRENDING}) ORDER BY edit_count DESC, title ASC NULLS LAST, window_start ASC LIMIT 200
"""
