"""Data-quality reports on the message log: duplicate deliveries and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.json import parse_payload, utf8_text
from wikipulse.functions.text import nfc
from wikipulse.functions.time import iso_instant
from wikipulse.sources.messages import read_messages


def replayed_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once under different log positions.

    Whole-row copies of one ``(partition, offset)`` are one message; a payload
    whose ``meta.id`` is seen in two or more distinct messages was re-sent by the
    producer.  The payload's own ``id`` is only unique within a wiki, so equal ones
    are no repeats by themselves; it is returned as ``event_id``.
    Returns ``event_id, deliveries, first_log_time, last_log_time, delay_seconds``.
    Both steps are aggregates that combine map-side.
    """
    payload = parse_payload(utf8_text("value"))
    distinct = read_messages(messages).select(payload["id"].alias("event_id"), payload["meta"]["id"].alias("uid"), "timestamp")
    per_id = distinct.where("event_id is not null and uid is not null").groupBy("uid").agg(
        F.min("event_id").alias("event_id"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("timestamp").alias("first_log_time"),
        F.max("timestamp").alias("last_log_time"),
    )
    return per_id.where(F.col("deliveries") > 1).select(
        "event_id",
        "deliveries",
        "first_log_time",
        "last_log_time",
        ((F.unix_micros("last_log_time") - F.unix_micros("first_log_time")) / 1e6).alias("delay_seconds"),
    )


def event_lateness(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How far the log time trails the change time, per wiki and UTC hour of log time.

    The lag is log time minus the payload's ``meta.dt`` in seconds (negative
    when the change time leads).  Rows without a readable change time are left
    out.  Returns ``wiki, hour, changes, median_lag_seconds, p99_lag_seconds,
    max_lag_seconds``; the percentiles are mergeable sketches
    (``percentile_approx``), so hot wikis aggregate map-side.
    """
    payload = parse_payload(utf8_text("value"))
    lags = messages.select(
        payload["wiki"].alias("wiki"),
        F.col("timestamp").alias("log_time"),
        iso_instant(payload["meta"]["dt"]).alias("change_time"),
    ).where(F.col("change_time").isNotNull() & F.col("log_time").isNotNull())
    lags = lags.select(
        "wiki",
        F.timestamp_seconds(F.floor(F.unix_seconds("log_time") / 3600) * 3600).alias("hour"),
        ((F.unix_micros("log_time") - F.unix_micros("change_time")) / 1e6).alias("lag"),
    )
    return lags.groupBy("wiki", "hour").agg(
        F.count(F.lit(1)).alias("changes"),
        F.percentile_approx("lag", 0.5, accuracy).cast("double").alias("median_lag_seconds"),
        F.percentile_approx("lag", 0.99, accuracy).cast("double").alias("p99_lag_seconds"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )


def hourly_edit_volume(changes: DataFrame) -> DataFrame:
    """Edits and bytes changed per wiki, UTC hour of the event time and bot flag.

    Returns ``wiki, hour, bot, edits, bytes_added, bytes_removed, net_bytes``:
    ``edits`` counts rows of type exactly ``edit``; the byte sums cover edits
    whose two lengths are known (additions and removals apart).  One partial
    aggregate, so a busy wiki or bot is reduced before the shuffle.
    """
    edit_rows = changes.where(F.col("type") == "edit").select(
        "wiki",
        F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("hour"),
        "bot",
        (F.col("length.new").cast("bigint") - F.col("length.old").cast("bigint")).alias("change"),
    )
    return edit_rows.groupBy("wiki", "hour", "bot").agg(
        F.count(F.lit(1)).alias("edits"),
        F.coalesce(F.sum(F.when(F.col("change") > 0, F.col("change"))), F.lit(0)).cast("bigint").alias("bytes_added"),
        F.coalesce(F.sum(F.when(F.col("change") < 0, -F.col("change"))), F.lit(0)).cast("bigint").alias("bytes_removed"),
        F.coalesce(F.sum("change"), F.lit(0)).cast("bigint").alias("net_bytes"),
    )


def title_form_collisions(base: DataFrame) -> DataFrame:
    """Titles that differ only in Unicode normal form, which exact-title analyses keep apart.

    Returns ``normalized_title, variants, rows``: the NFC form, its distinct raw
    spellings (sorted) and the rows they cover, for forms with two or more
    spellings.  Rows are first reduced to one per raw title (a partial
    aggregate), so the normalisation runs once per distinct title, not per row.
    """
    per_title = base.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("rows"))
    forms = per_title.select("title", "rows", nfc(F.col("title")).alias("normalized_title"))
    grouped = forms.groupBy("normalized_title").agg(
        F.sort_array(F.collect_list("title")).alias("variants"), F.sum("rows").cast("bigint").alias("rows")
    )
    return grouped.where(F.size("variants") > 1)


def bot_share_by_wiki(changes: DataFrame) -> DataFrame:
    """Per wiki and UTC hour of the event time, how much of the activity comes from bots.

    Returns ``wiki, hour, events, flagged_events, bot_events, bot_share,
    bytes_changed, bot_bytes_changed``: ``events`` counts every change,
    ``flagged_events`` those with a known bot flag, ``bot_share`` is
    ``bot_events / flagged_events`` (null when no flag is known), and the byte
    columns sum the absolute size changes of edits with both lengths known.
    One aggregate that combines map-side.
    """
    is_bot = F.col("bot") == F.lit(True)
    size = F.when(
        F.col("type") == "edit", F.abs(F.col("length.new").cast("bigint") - F.col("length.old").cast("bigint"))
    )
    rows = changes.where(F.col("event_time").isNotNull()).select(
        "wiki",
        F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("hour"),
        "bot",
        size.alias("size"),
    )
    agg = rows.groupBy("wiki", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("bot").alias("flagged_events"),
        F.count(F.when(is_bot, 1)).alias("bot_events"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes_changed"),
        F.coalesce(F.sum(F.when(is_bot, F.col("size"))), F.lit(0)).cast("bigint").alias("bot_bytes_changed"),
    )
    return agg.select(
        "wiki", "hour", "events", "flagged_events", "bot_events",
        F.when(F.col("flagged_events") > 0, F.col("bot_events") / F.col("flagged_events")).alias("bot_share"),
        "bytes_changed", "bot_bytes_changed",
    )
