"""Activity counts per wiki and per human user."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wiki_counts(base: DataFrame) -> DataFrame:
    """Events per wiki, all types and bots included; a null wiki is its own group."""
    return base.groupBy("wiki").agg(F.count(F.lit(1)).alias("event_count"))


def human_events(base: DataFrame) -> DataFrame:
    """Rows whose bot flag is false; a true or missing flag is excluded."""
    return base.where(F.col("bot") == F.lit(False))


def user_activity(base: DataFrame) -> DataFrame:
    """Events per human user across wikis; a null user is one row."""
    return human_events(base).groupBy("user").agg(F.count(F.lit(1)).alias("activity_count"))


def distinct_users_approx(rsd: float) -> Column:
    """Estimated distinct non-null users, with at most that relative deviation, from a sketch that lists them while they are few."""
    # The sketch leaves out empty strings, which are names here, so none is.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user"), ceil(2 * log2(1.04 / rsd))))


def active_users_approx(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct human users per wiki and overall: ``scope, wiki, approx_users``.

    One pass with a rollup: sketches are merged map-side, so the shuffle carries
    one per wiki and task, never all user names; a wiki with few users has a small one.
    The overall row has scope ``all`` and a null wiki; a null wiki of the data
    stays a ``wiki`` row, told apart by ``grouping``.
    """
    agg = human_events(base).rollup("wiki").agg(
        distinct_users_approx(rsd).alias("approx_users"), F.grouping("wiki").alias("_total")
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.lit("wiki")).alias("scope"),
        "wiki",
        F.col("approx_users").cast("bigint").alias("approx_users"),
    )


# Reference SQL over the stored tables, as views named after them.
WIKI_COUNTS_SQL = "SELECT wiki, COUNT(*) AS event_count FROM events_base GROUP BY wiki"
USER_ACTIVITY_SQL = (
    "SELECT \"user\", COUNT(*) AS activity_count FROM events_base WHERE bot = FALSE GROUP BY \"user\""
)


def editing_sessions(
    base: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600, by: tuple[str, ...] = ("user",)
) -> DataFrame:
    """Editing sessions per user: a session ends when the user is idle for more than ``gap_seconds``.

    Returns ``user, session_start, session_end, events`` for every non-null user
    (rows without a time are left out); ``by=("user", "wiki")`` splits sessions
    per wiki as well and adds ``wiki`` after ``user`` (a null wiki is its own value).  Sessions are found without sorting any
    user's whole history in one task, so a bot with a large share of all events
    is spread over its time chunks:

    1. the previous event time of each row comes from the chunked ``lag``;
    2. a row starts a session when it has no predecessor or the gap exceeds the limit;
    3. each row's session start is the latest start at or before it: a running
       maximum inside its (user, chunk), else the latest start of the user's
       earlier chunks, taken from one summary row per chunk;
    4. sessions are an aggregate by (user, session start).
    """
    from pyspark.sql import Window

    from wikipulse.operators.ordering import chunk_keys, with_previous

    group = list(by)
    rows = base.where(F.col("user").isNotNull() & F.col("event_time").isNotNull()).select(*group, "event_time")
    with_prev = with_previous(rows, group, ["event_time"], ["event_time"], "event_time", chunk_seconds, "prev_")
    gap = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    starts = with_prev.select(
        *group,
        "event_time",
        F.when(F.col("prev_event_time").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), F.col("event_time")).alias(
            "_start"
        ),
    )
    keyed, key_names = chunk_keys(starts, group, "event_time", chunk_seconds)
    upto = Window.partitionBy(*key_names, "_chunk").orderBy("event_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_chunk = keyed.select("*", F.max("_start").over(upto).alias("_in_chunk"))
    earlier = Window.partitionBy(*key_names).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        keyed.groupBy(*key_names, "_chunk")
        .agg(F.max("_start").alias("_chunk_start"))
        .select(*key_names, "_chunk", F.max("_chunk_start").over(earlier).alias("_carry"))
    )
    filled = in_chunk.join(carried, on=[*key_names, "_chunk"], how="left").select(
        *group, "event_time", F.coalesce("_in_chunk", "_carry").alias("session_start")
    )
    return filled.groupBy(*group, "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events")
    )


EDITING_SESSIONS_SQL = """
WITH r AS (SELECT "user", event_time FROM events_base WHERE "user" IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT *, lag(event_time) OVER (PARTITION BY "user" ORDER BY event_time) AS prev FROM r),
s AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM p),
g AS (SELECT *, sum(st) OVER (PARTITION BY "user" ORDER BY event_time, st DESC ROWS UNBOUNDED PRECEDING) AS sid
      FROM s)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end, COUNT(*) AS events
FROM g GROUP BY "user", sid
"""

EDITING_SESSIONS_BY_WIKI_SQL = """
WITH r AS (SELECT "user", wiki, event_time FROM events_base WHERE "user" IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT *, lag(event_time) OVER (PARTITION BY "user", wiki ORDER BY event_time) AS prev FROM r),
s AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM p),
g AS (SELECT *, sum(st) OVER (PARTITION BY "user", wiki ORDER BY event_time, st DESC ROWS UNBOUNDED PRECEDING) AS sid
      FROM s)
SELECT "user", wiki, min(event_time) AS session_start, max(event_time) AS session_end, COUNT(*) AS events
FROM g GROUP BY "user", wiki, sid
"""
