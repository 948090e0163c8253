"""How editors behave over time and towards each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions.time import utc_date
from wikipulse.operators.activity import human_events
from wikipulse.operators.edits import edit_sizes


def back_and_forth_editors(edits: DataFrame) -> DataFrame:
    """Pairs of users who replaced each other's revisions of a page: wiki, title, user_a, user_b, a_over_b, b_over_a.

    An edit replaces the revision named by its ``revision_old``, so each edit meets only those rows that hold that
    revision.  Revisions are counted once however often their rows repeat; ``user_a`` comes first by code point.
    """
    rows = edits.where("wiki is not null and title is not null and user is not null and revision_new is not null")
    newer = rows.where("revision_old is not null").select("wiki", "title", F.col("revision_old").alias("revision"), F.col("user").alias("x"), "revision_new").distinct()
    older = rows.select("wiki", "title", F.col("revision_new").alias("revision"), F.col("user").alias("y")).distinct()
    replaced = newer.join(older, ["wiki", "title", "revision"]).where("x <> y")
    pair = replaced.groupBy("wiki", "title", F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b"))
    over = {name: F.count_distinct(F.when(cond, F.col("revision_new"))).alias(name) for name, cond in (("a_over_b", F.expr("x < y")), ("b_over_a", F.expr("x > y")))}
    return pair.agg(*over.values()).where("a_over_b > 0 and b_over_a > 0")


def consistent_large_editors(edits: DataFrame, threshold: int = 5000) -> DataFrame:
    """Users with edits of over ``threshold`` bytes: user, edits, large_edits, active_days, large_edit_days.

    Edits are first counted per user and day, so days need no distinct count and a busy user no task of its own.
    """
    sized = edit_sizes(edits)
    days = sized.groupBy("user", utc_date(F.col("event_time")).alias("day")).agg(F.count("*").alias("edits"), F.count_if(F.col("size_diff") > threshold).alias("large"))
    users = days.groupBy("user").agg(
        F.sum("edits").alias("edits"), F.sum("large").alias("large_edits"), F.count("day").alias("active_days"), F.count_if((F.col("large") > 0) & F.col("day").isNotNull()).alias("large_edit_days"))
    return users.where("large_edits > 0")


def editor_retention(base: DataFrame) -> DataFrame:
    """Return of new human editors: first_day, day, users, share of all users first seen on that day."""
    days = human_events(base).where("user is not null and event_time is not null").select("user", utc_date(F.col("event_time")).alias("day")).distinct()
    first = days.groupBy("user").agg(F.min("day").alias("first_day"))
    counts = days.join(first, "user").groupBy("first_day", "day").agg(F.count("*").alias("users"))
    everyone = F.max(F.when(F.col("day") == F.col("first_day"), F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("users") / everyone)


BACK_AND_FORTH_EDITORS_SQL = """
WITH e AS (SELECT * FROM events_edit WHERE wiki IS NOT NULL AND title IS NOT NULL AND "user" IS NOT NULL AND revision_new IS NOT NULL),
     over AS (SELECT b.wiki, b.title, b."user" AS x, a."user" AS y, count(DISTINCT b.revision_new) AS n
              FROM e a JOIN e b ON a.wiki = b.wiki AND a.title = b.title AND b.revision_old = a.revision_new AND a."user" <> b."user" GROUP BY ALL)
SELECT p.wiki, p.title, p.x AS user_a, p.y AS user_b, p.n AS a_over_b, q.n AS b_over_a
FROM over p JOIN over q ON p.wiki = q.wiki AND p.title = q.title AND p.x = q.y AND p.y = q.x WHERE p.x < p.y
"""
CONSISTENT_LARGE_EDITORS_SQL = """
WITH e AS (SELECT "user", CAST(event_time AS DATE) AS day, abs(CAST(new_length AS BIGINT) - CAST(old_length AS BIGINT)) > 5000 AS large FROM edits)
SELECT "user", count(*) AS edits, count(*) FILTER (large) AS large_edits, count(DISTINCT day) AS active_days,
       count(DISTINCT day) FILTER (large) AS large_edit_days
FROM e GROUP BY "user" HAVING count(*) FILTER (large) > 0
"""
EDITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT "user", CAST(event_time AS DATE) AS day FROM base WHERE bot = FALSE AND "user" IS NOT NULL AND event_time IS NOT NULL),
     f AS (SELECT "user", min(day) AS first_day FROM d GROUP BY 1)
SELECT first_day, day, count(*) AS users, count(*) / (SELECT count(*) FROM f g WHERE g.first_day = f.first_day) AS share
FROM d JOIN f USING ("user") GROUP BY first_day, day
"""
