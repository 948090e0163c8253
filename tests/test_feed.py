"""Captured-feed extraction against a brute-force Python reading of the same lines."""

from pyspark.sql import functions as F

from tests.helpers import python_json_value
from wikipulse.sources import feed

# Lines made up for the test, including the faults a cut connection produces.
LINES = [
    ":ok", "", "event: message", 'id: [{"offset":1}]', 'data:{"a":2}', 'Data: {"a":3}', ' data: {"a":4}',
    'data: {"a":1}', "data: 42", 'data: {"a":', "data: ", "data: null", 'data:  {"b":1}  ', 'data: {"n":NaN}',
    'data: {"k":1,"k":2}', 'data: {"t":1} trailing', 'data: {"t":1}}', 'data: {"t":1}]', "data: [1, 2]", "data: 1, 2",
    "data: 'single'", 'data: "text"', "retry: 1000", 'data: {"u":"\\u00e9"}', "data: -Infinity", "data: {}",
    "data: +INF", 'data: {"n":-INF}', "data: +Infinity", 'data: {"t":"a \\\\" +INF", "n":NaN}', 'data: {"t":"\\"", "n":+INF}', 'data: {"t":"+INF -INF"}',
]


def lines_df(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id bigint, value string")


def test_payloads_and_rejects_match_python(spark):
    df = lines_df(spark)
    kept = {r.line_id: r.raw_json for r in feed.sse_payloads(df).collect()}
    rejected = {r.line_id: r.raw_text for r in feed.sse_rejects(df).collect()}
    for i, line in enumerate(LINES):
        if not line.startswith("data: "):
            assert i not in kept and i not in rejected
            continue
        payload = line[6:]
        if python_json_value(payload):
            assert kept.get(i) == payload, (line, "should be kept")
        else:
            assert rejected.get(i) == payload, (line, "should be rejected")
    assert not set(kept) & set(rejected)


def test_whole_feed_matches_python(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/feed_lines.parquet")
    kept = {r.line_id for r in feed.sse_payloads(lines).select("line_id").collect()}
    rejected = {r.line_id for r in feed.sse_rejects(lines).select("line_id").collect()}
    expect_kept, expect_rejected = set(), set()
    for r in lines.collect():
        if r.value.startswith("data: "):
            (expect_kept if python_json_value(r.value[6:]) else expect_rejected).add(r.line_id)
    assert kept == expect_kept
    assert rejected == expect_rejected
    assert rejected, "the capture holds broken payloads"


def test_text_feed_keeps_line_order(spark, scratch):
    path = f"{scratch}/feed.txt"
    with open(path, "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    read = feed.read_feed_lines(spark, path).orderBy("line_id").select("value").collect()
    assert [r.value for r in read] == LINES
    assert feed.read_feed_lines(spark, path).select(F.count_distinct("line_id")).first()[0] == len(LINES)
