"""Decoding, parsing and routing of message rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import bag, python_json_object_prefix
from wikipulse.operators import changes
from wikipulse.schemas import MESSAGE_SCHEMA
from wikipulse.sources.messages import read_message_log, read_messages

T0 = dt.datetime(2024, 1, 1, 0, 0, 5)


def messages(spark, values):
    rows = [(i, 0, T0, 0, "t", None, None if v is None else v.encode("utf-8") if isinstance(v, str) else v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_field_rules(spark):
    # Payloads made up for the test, one fault each.
    values = [
        '{"id":1,"type":"edit"',
        '{"id":"x","type":"edit","title":"A"}',
        '{"type":"edit","length":{"old":3000000000,"new":5}}',
        '{"bot":"false","title":7}',
        '{"type":"a","type":"b"}',
        '{"id":NaN,"type":"edit","bot":true}',
        '{"type":"log"} trailing',
        '{"Title":"x","type":"new"}',
        "42", "", None, "[]",
    ]
    out = changes.changes_from_messages(messages(spark, values)).orderBy("id").collect()
    assert [r.id for r in out] == list(range(len(values)))
    r = out
    assert (r[0].type, r[0].event_id) == (None, None)
    assert (r[1].event_id, r[1].type, r[1].title) == (None, "edit", "A")
    assert (r[2].length.old, r[2].length.new) == (None, 5)
    assert (r[3].bot, r[3].title) == (None, "7")
    assert r[4].type == "b"
    assert (r[5].event_id, r[5].type, r[5].bot) == (None, "edit", True)
    assert r[6].type == "log"
    assert (r[7].title, r[7].type) == (None, "new")
    for broken in r[8:]:
        assert broken.type is None and broken.title is None
    assert r[10].raw_json is None
    assert all(x.event_time == T0 for x in r)


def test_routes_by_exact_type(spark):
    values = ['{"type":"edit"}', '{"type":"Edit"}', '{"type":"categorize"}', '{"title":"x"}', '{"type":"log"}',
              '{"type":"new","length":{"new":12}}', "oops"]
    ch = changes.changes_from_messages(messages(spark, values))
    assert changes.base_events(ch).count() == len(values)
    assert changes.raw_events(ch).count() == len(values)
    assert changes.edit_events(ch).count() == 1
    assert changes.log_events(ch).count() == 1
    assert [r.length for r in changes.new_page_events(ch).collect()] == [12]
    counts = {r.route: r.rows for r in changes.route_counts(ch).collect()}
    assert counts == {"base": 7, "raw": 7, "edit": 1, "log": 1, "new": 1}


def test_route_counts_empty(spark):
    counts = {r.route: r.rows for r in changes.route_counts(changes.changes_from_messages(messages(spark, []))).collect()}
    assert counts == {"base": 0, "raw": 0, "edit": 0, "log": 0, "new": 0}


def test_invalid_utf8_is_replaced(spark):
    raw = b'{"title":"a\xffb","type":"edit"}'
    out = changes.decode_messages(messages(spark, [raw])).first()
    assert out.raw_json == raw.decode("utf-8", "replace")


def test_malformed_matches_python_on_whole_logs(spark, data_root):
    for scale in ("sf0.01", "odd"):
        log = read_message_log(spark, f"{data_root}/{scale}/messages.parquet")
        got = bag(changes.malformed_messages(log).collect())
        want = bag(
            (r.partition, r.offset, r.timestamp, r.text)
            for r in changes.decode_messages(log).select(
                "partition", F.col("kafka_id").alias("offset"), F.col("event_time").alias("timestamp"),
                F.col("raw_json").alias("text"),
            ).collect()
            if not python_json_object_prefix(r.text)
        )
        assert got == want, scale
        assert got


def test_read_messages_one_row_per_message(spark, data_root):
    import duckdb

    from wikipulse.sources.messages import READ_MESSAGES_SQL

    path = f"{data_root}/odd/messages.parquet"
    log = read_message_log(spark, path)
    distinct = read_messages(log)
    assert distinct.count() == log.select("partition", "offset").distinct().count()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW messages AS SELECT * FROM read_parquet('{path}')")
    assert bag(distinct.collect()) == bag(con.execute(READ_MESSAGES_SQL).fetchall())
    assert read_messages(log, starting="latest").count() == 0


def test_payload_time(spark):
    values = ['{"meta":{"dt":"2026-03-03T03:20:23.536Z"},"id":7,"type":"edit"}', '{"meta":{"dt":"garbage"}}', "{}"]
    out = changes.payload_time_changes(messages(spark, values)).orderBy("id").collect()
    assert out[0].event_time == dt.datetime(2026, 3, 3, 3, 20, 23, 536000)
    assert out[0].event_id == 7 and out[0].log_time == T0
    assert out[1].event_time is None and out[2].event_time is None


def test_payload_time_source(spark):
    values = ['{"meta":{"dt":"2026-03-03T03:20:23.536Z"},"type":"edit"}', '{"type":"edit"}']
    out = changes.changes_from_messages(messages(spark, values), time_source="payload").orderBy("id").collect()
    assert out[0].event_time == dt.datetime(2026, 3, 3, 3, 20, 23, 536000)
    assert out[1].event_time is None


def test_utf8_repair_matches_python_on_whole_logs(spark, data_root):
    for scale in ("sf0.01", "odd"):
        log = read_message_log(spark, f"{data_root}/{scale}/messages.parquet")
        rows = changes.decode_messages(log).select("raw_json").collect()
        values = log.select("value").collect()
        got = sorted((r.raw_json or "") for r in rows)
        want = sorted((bytes(v.value).decode("utf-8", "replace") if v.value is not None else "") for v in values)
        assert got == want, scale


def test_single_quoted_payloads_are_malformed_not_parsed(spark):
    # Payloads made up for the test.
    values = [
        """{'type':'edit'}""", """{"type":'edit'}""", """{"type":"it's"}""", """{"type":"a\\"'b"} that's all""", """{"type":"a"}""",
    ]
    log = messages(spark, values)
    parsed = changes.flatten_changes(changes.parse_changes(changes.decode_messages(log)))
    kinds = {r["id"]: r["type"] for r in parsed.select("id", "type").collect()}
    assert [kinds[k] for k in sorted(kinds)] == ([None, None, "it's", "a\"'b", "a"] if len(kinds) > 1 else None)
    assert {r["raw_json"] for r in changes.malformed_messages(log).collect()} == set(values[:2])
    # The parse is still pruned to the one field that is read.
    plan = parsed.select("type")._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(type,StringType,true)" in plan and "log_action" not in plan
