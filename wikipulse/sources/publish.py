"""Publishing change events as an unkeyed log of UTF-8 JSON messages.

With ``fmt="kafka"`` rows go to a topic (``value`` binary, ``key`` null; of other
columns Kafka's writer takes only ``headers`` and ``partition``); with a file format they go to a folder with the same
``key``/``value`` columns, which a message-log reader can replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, text_col: str = "raw_json", keep=()) -> DataFrame:
    """``key`` (null) and ``value`` (the text as UTF-8 bytes), plus the ``keep`` columns.

    The text is published as it is, not re-serialised, so unknown fields and
    formatting survive.  Rows with null or empty text are skipped.
    """
    text = F.col(text_col)
    return df.where(text.isNotNull() & (F.length(text) > 0)).select(
        F.lit(None).cast("binary").alias("key"), F.encode(text, "UTF-8").alias("value"), *keep
    )


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None, order_by=None) -> None:
    """Write message rows to a folder (file formats) or a topic (``fmt="kafka"``, ``target`` is the topic).

    ``order_by`` publishes in that order: a range-partitioned global sort, so
    the order holds across the output files without funnelling through one task.
    """
    out = messages.orderBy(*order_by) if order_by else messages
    writer = out.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.option("topic", target).save()
    else:
        writer.mode("errorifexists").save(target)
