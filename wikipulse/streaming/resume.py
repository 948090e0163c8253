"""Restart of the streaming ingest: the message log arrives in portions, with a stop between them.

The log is landed in two portions split by log time at its first tercile, so
each row lands exactly once; the ingest itself is the library's, run twice on
one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.session import new_work_dir
from wikipulse.sources.messages import read_message_log, read_message_stream
from wikipulse.sources.tables import TableStore
from wikipulse.streaming.ingest import read_event_table, start_ingest


def resume_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the first portion, stop, land the rest, restart on the same checkpoint; raw table read back."""
    work = new_work_dir(spark, "resume")
    landing = f"{work}/landing"
    store = TableStore(f"{work}/tables")
    checkpoint = f"{work}/checkpoint"
    messages = read_message_log(spark, f"{folder.rstrip('/')}/messages.parquet")
    with_t = messages.withColumn("_t", F.unix_micros("timestamp"))
    cut = next(iter(with_t.approxQuantile("_t", [1 / 3], 0.001)), 0)  # an empty log has no tercile
    early = with_t.where(F.col("_t") < F.lit(int(cut))).drop("_t")
    late = with_t.where(F.col("_t") >= F.lit(int(cut))).drop("_t")

    early.write.parquet(f"{landing}/part=0")
    first = start_ingest(read_message_stream(spark, f"{landing}/*"), store, checkpoint, trigger={"availableNow": True})
    first.awaitTermination()
    first.stop()

    late.write.parquet(f"{landing}/part=1")
    second = start_ingest(read_message_stream(spark, f"{landing}/*"), store, checkpoint, trigger={"availableNow": True})
    second.awaitTermination()
    return read_event_table(spark, store, "raw")
