"""From message rows to change records and the five routed event tables.

Every function here is a stateless projection or filter, so each works the same
on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.json import is_json_object, parse_payload, utf8_text
from wikipulse.functions.time import iso_instant
from wikipulse.schemas import BASE_COLUMNS, CHANGE_COLUMNS, LOG_COLUMNS, NEW_PAGE_COLUMNS, RAW_COLUMNS


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message value as UTF-8 text, with time and id taken from the envelope.

    Returns ``raw_json, event_time, kafka_id, partition``.  The log time is the
    event time; the payload's own ``meta.dt`` is not used here.
    """
    return messages.select(
        utf8_text("value").alias("raw_json"),
        F.col("timestamp").alias("event_time"),
        F.col("offset").alias("kafka_id"),
        F.col("partition"),
    )


def parse_changes(decoded: DataFrame) -> DataFrame:
    """Parse each decoded message against the payload schema, never dropping a row.

    Returns ``data, event_time, kafka_id, partition, raw_json``; ``data`` is the
    payload struct (all-null fields for a broken or non-object text).
    """
    return decoded.select(
        parse_payload("raw_json").alias("data"), "event_time", "kafka_id", "partition", "raw_json"
    )


def flatten_changes(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The thirteen change columns every route reads, after the ``keep`` columns of the message, such as its partition.

    The payload ``id`` becomes ``event_id`` and the log offset becomes ``id``;
    ``meta`` is dropped; ``length`` and ``revision`` stay nested.
    """
    d = F.col("data")
    return parsed.select(
        *keep,
        d["id"].alias("event_id"), d["type"].alias("type"), d["title"].alias("title"), d["user"].alias("user"),
        d["wiki"].alias("wiki"), d["bot"].alias("bot"), d["length"].alias("length"),
        d["revision"].alias("revision"), d["log_type"].alias("log_type"), d["log_action"].alias("log_action"),
        "event_time", F.col("kafka_id").alias("id"), "raw_json",
    )


def changes_from_messages(messages: DataFrame, time_source: str = "log", keep: Sequence[str] = ()) -> DataFrame:
    """decode -> parse -> flatten in one call.

    ``time_source="log"`` (the default) takes the event time from the message
    envelope; ``"payload"`` takes it from the payload's ``meta.dt`` instead
    (null when missing or unreadable), for logs whose append time is not the
    change time.
    """
    flat = flatten_changes(parse_changes(decode_messages(messages)), keep)
    if time_source == "log":
        return flat
    if time_source != "payload":
        raise ValueError("time_source must be 'log' or 'payload'")
    change_time = iso_instant(parse_payload("raw_json")["meta"]["dt"])
    return flat.withColumn("event_time", change_time)


def changes_from_payloads(payloads: DataFrame, text_col: str = "raw_json", keep=("line_id",)) -> DataFrame:
    """Change records from bare payload texts without a message envelope.

    The event time is the payload's ``meta.dt`` (an ISO-8601 instant; null when
    missing or unreadable) and ``id`` is the payload id.  ``keep`` columns (such
    as the feed's ``line_id``) are carried in front.
    """
    parsed = payloads.select(*keep, parse_payload(text_col).alias("data"), F.col(text_col).alias("raw_json"))
    d = F.col("data")
    return parsed.select(
        *keep,
        d["id"].alias("event_id"), d["type"].alias("type"), d["title"].alias("title"), d["user"].alias("user"),
        d["wiki"].alias("wiki"), d["bot"].alias("bot"), d["length"].alias("length"),
        d["revision"].alias("revision"), d["log_type"].alias("log_type"), d["log_action"].alias("log_action"),
        iso_instant(d["meta"]["dt"]).alias("event_time"), d["id"].alias("id"), "raw_json",
    )


def _before(columns: Sequence[str], keep: Sequence[str]) -> list[str]:
    """The ``keep`` columns that a table doesn't have anyway."""
    return [c for c in keep if c not in columns]


def base_events(changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Common columns of every change, whatever its type, broken rows included.

    Like the other routes, it puts the ``keep`` columns in front.
    """
    return changes.select(*_before(BASE_COLUMNS, keep), *BASE_COLUMNS)


def edit_events(changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Changes of type exactly ``edit``, page sizes and revisions unnested."""
    return changes.where(F.col("type") == "edit").select(
        *keep,
        "title", "event_time", "user", "wiki",
        F.col("length.old").alias("old_length"), F.col("length.new").alias("new_length"),
        F.col("revision.old").alias("revision_old"), F.col("revision.new").alias("revision_new"),
    )


def log_events(changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Changes of type exactly ``log`` (blocks, deletions, uploads...)."""
    return changes.where(F.col("type") == "log").select(*keep, *LOG_COLUMNS)


def new_page_events(changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Page creations (type exactly ``new``) with the new page's size."""
    return changes.where(F.col("type") == "new").select(
        *keep, "title", "event_time", "user", "wiki", F.col("length.new").alias("length")
    ).select(*keep, *NEW_PAGE_COLUMNS)


def raw_events(changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Archive of every message as text with its log time and offset."""
    return changes.select(*_before(RAW_COLUMNS, keep), *RAW_COLUMNS)


ROUTES = {
    "base": base_events,
    "edit": edit_events,
    "log": log_events,
    "new": new_page_events,
    "raw": raw_events,
}


def route_counts(changes: DataFrame) -> DataFrame:
    """Rows each route receives, from one pass over the changes: ``route, rows``.

    Computed as one global aggregate with conditional counts rather than five
    scans; a route that receives nothing reports 0.
    """
    t = F.col("type")
    agg = changes.agg(
        F.count(F.lit(1)).alias("base"),
        F.count(F.when(t == "edit", 1)).alias("edit"),
        F.count(F.when(t == "log", 1)).alias("log"),
        F.count(F.when(t == "new", 1)).alias("new"),
        F.count(F.lit(1)).alias("raw"),
    )
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("route"), F.col(r).cast("bigint").alias("rows")) for r in ROUTES]))
        .alias("r")
    ).select("r.route", "r.rows")


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages from which no change field can be read: ``partition, offset, timestamp, raw_json``.

    Malformed means the UTF-8 text is null, blank, not a JSON object (``42``,
    ``null``, ``[]``, a string) or a cut-off object.  A complete object is never
    malformed, whatever its fields hold or whatever text follows it.
    """
    text = utf8_text("value")
    return messages.select("partition", "offset", "timestamp", text.alias("raw_json")).where(
        ~is_json_object(F.col("raw_json"))
    )


def payload_time_changes(messages: DataFrame) -> DataFrame:
    """Change records timed by the payload's ``meta.dt`` instead of the log time.

    Returns ``partition, id, event_id, event_time, log_time, type, title, user,
    wiki``; late rows keep their own change time and nothing is dropped.
    """
    parsed = parse_changes(decode_messages(messages))
    d = F.col("data")
    return parsed.select(
        "partition", F.col("kafka_id").alias("id"), d["id"].alias("event_id"),
        iso_instant(d["meta"]["dt"]).alias("event_time"), F.col("event_time").alias("log_time"),
        d["type"].alias("type"), d["title"].alias("title"), d["user"].alias("user"), d["wiki"].alias("wiki"),
    )


__all__ = [
    "BASE_COLUMNS", "CHANGE_COLUMNS", "ROUTES", "base_events", "changes_from_messages", "changes_from_payloads", "decode_messages", "edit_events",
    "flatten_changes", "log_events", "malformed_messages", "new_page_events", "parse_changes",
    "payload_time_changes", "raw_events", "route_counts",
]
