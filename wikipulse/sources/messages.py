"""The message log: a Kafka topic, or files with the same columns.

A store or source is just a Spark format plus options.  With ``format="kafka"``
the reader subscribes to a topic; with a file format it reads a folder of message
files laid out like Kafka's rows (``partition``, ``offset``, ``timestamp``,
``value``...), which is how captured or exported logs are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from wikipulse.schemas import MESSAGE_SCHEMA


def kafka_options(bootstrap_servers: str, topic: str, starting: str = "latest", **extra) -> dict:
    """Options for Spark's Kafka source subscribing to one topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting, **extra}


def read_message_log(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Batch read of every delivered message row, repeats included.

    Parsing JSON dominates the cost of reading a log, and it runs one task per
    input split.  For a log exported as a few large files, ``partitions`` deals
    the rows round-robin over that many tasks first, which shuffles every payload;
    without it the source's splits are kept.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
    log = reader.load(path) if path else reader.load()
    return log.repartition(partitions) if partitions else log


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the message log with the envelope columns."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if path:
            path = streamable_path(spark, path)
    return reader.load(path) if path else reader.load()


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file stream source watches folders; a single file is turned into a glob
    that matches only that file, so it can be streamed as well.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def read_messages(messages: DataFrame, starting: str = "earliest") -> DataFrame:
    """One row per distinct message with its envelope: (partition, offset, timestamp, value).

    A message is identified by ``(partition, offset)``; an offset alone repeats
    across partitions.  Rows repeated whole by overlapping exports collapse to one.
    ``starting="latest"`` begins after the newest message, so a first batch read
    returns nothing; ``"earliest"`` replays the whole log.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    cols = messages.select("partition", "offset", "timestamp", "value")
    if starting == "latest":
        return cols.limit(0)
    # Copies of one (partition, offset) are whole-row repeats, so keeping any one
    # is exact; the aggregate is partial on the map side, so hot keys stay cheap.
    return cols.dropDuplicates(["partition", "offset"])


# One row per distinct message of the log: copies of a (partition, offset) are whole-row repeats.
READ_MESSAGES_SQL = 'SELECT DISTINCT "partition", "offset", "timestamp", value FROM messages'
