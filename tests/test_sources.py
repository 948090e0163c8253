"""Source and sink configuration that does not need a broker or a store to check."""

from wikipulse.sources.messages import kafka_options, read_message_log, streamable_path
from wikipulse.sources.tables import TableStore, path_exists


def test_connector_store_passes_table_name():
    store = TableStore(None, fmt="org.apache.spark.sql.cassandra", options={"keyspace": "wiki"})
    assert store.path("events_base") is None
    assert store.options_for("events_base") == {"keyspace": "wiki", "table": "events_base"}
    files = TableStore("/data/wiki/")
    assert files.path("events_base") == "/data/wiki/events_base"
    assert files.options_for("events_base") == {}


def test_kafka_options():
    opts = kafka_options("broker:9092", "wiki_edits", starting="earliest", maxOffsetsPerTrigger="100000")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "wiki_edits",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100000",
    }


def test_single_file_becomes_a_streamable_glob(spark, data_root):
    path = f"{data_root}/sf0.001/messages.parquet"
    assert streamable_path(spark, path) == path[:-1] + "[t]"
    folder = f"{data_root}/sf0.001"
    assert streamable_path(spark, folder) == folder
    assert path_exists(spark, path) and not path_exists(spark, f"{folder}/missing")


def test_log_is_dealt_over_partitions_on_request(spark, data_root):
    path = f"{data_root}/sf0.001/messages.parquet"
    plain = read_message_log(spark, path)
    spread = read_message_log(spark, path, partitions=4)
    assert spread.rdd.getNumPartitions() == 4
    assert spread.count() == plain.count()
