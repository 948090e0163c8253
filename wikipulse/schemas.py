"""Schemas of the change payload, the message envelope and the stored tables."""

from pyspark.sql import types as T

# The fields of a change event the jobs read.  Every field is nullable; any other
# JSON key is ignored here and survives only in the raw archive.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("dt", T.StringType()),
                    T.StructField("id", T.StringType()),
                    T.StructField("uri", T.StringType()),
                ]
            ),
        ),
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField(
            "length",
            T.StructType([T.StructField("old", T.IntegerType()), T.StructField("new", T.IntegerType())]),
        ),
        T.StructField(
            "revision",
            T.StructType([T.StructField("old", T.LongType()), T.StructField("new", T.LongType())]),
        ),
        T.StructField("log_type", T.StringType()),
        T.StructField("log_action", T.StringType()),
    ]
)

# Columns a log-based message source delivers (the Kafka source's layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A captured feed: one row per text line, in capture order.
FEED_LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])

# Column order of the flattened change record and of each routed table.
CHANGE_COLUMNS = (
    "event_id", "type", "title", "user", "wiki", "bot", "length", "revision",
    "log_type", "log_action", "event_time", "id", "raw_json",
)
BASE_COLUMNS = ("event_time", "id", "type", "title", "user", "wiki", "bot")
EDIT_COLUMNS = (
    "title", "event_time", "user", "wiki", "old_length", "new_length", "revision_old", "revision_new",
)
LOG_COLUMNS = ("title", "event_time", "user", "wiki", "log_type", "log_action")
NEW_PAGE_COLUMNS = ("title", "event_time", "user", "wiki", "length")
RAW_COLUMNS = ("event_time", "id", "raw_json")

# Natural key of a stored edit.
EDIT_KEY = ("wiki", "revision_new")

# Stored table names.
BASE_TABLE = "events_base"
EDIT_TABLE = "events_edit"
LOG_TABLE = "events_log"
NEW_PAGE_TABLE = "events_new"
RAW_TABLE = "raw_events"
EVENT_TABLES = (BASE_TABLE, EDIT_TABLE, LOG_TABLE, NEW_PAGE_TABLE, RAW_TABLE)

# DDL of each stored event table, for reading a table that may still be empty.
TABLE_DDL = {
    BASE_TABLE: "event_time timestamp, id bigint, type string, title string, user string, wiki string, bot boolean",
    EDIT_TABLE: (
        "title string, event_time timestamp, user string, wiki string, old_length int, new_length int, "
        "revision_old bigint, revision_new bigint"
    ),
    LOG_TABLE: "title string, event_time timestamp, user string, wiki string, log_type string, log_action string",
    NEW_PAGE_TABLE: "title string, event_time timestamp, user string, wiki string, length int",
    RAW_TABLE: "event_time timestamp, id bigint, raw_json string",
}
