"""Preview of the parsed change stream, for watching an ingest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikipulse.operators.changes import changes_from_messages

BATCH = "preview_batch"


def start_preview(messages: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every change of each micro-batch as a line of JSON, untruncated, and tell on the console where to look.

    The console gets the parsed schema once, then for each batch its number of rows and the folder with its lines.  The
    executors write these, so however busy the stream is, no row passes through the driver.
    """
    parsed = changes_from_messages(messages)
    parsed.printSchema()

    def show(batch: DataFrame, batch_id: int) -> None:
        place = f"{folder.rstrip('/')}/{BATCH}={batch_id}"
        batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).write.mode("overwrite").text(place)
        print(f"Batch {batch_id}: {batch.sparkSession.read.text(place).count()} changes in {place}")

    writer = parsed.writeStream.foreachBatch(show)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all batches so far: ``value``, and the batch's number in ``preview_batch``."""
    return spark.read.schema(f"value string, {BATCH} bigint").text(folder)
