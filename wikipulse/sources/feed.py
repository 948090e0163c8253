"""Captured server-sent-events feeds: payload extraction, quarantine and publishing.

A feed is text lines: ``event: message``, ``id: ...``, ``data: {json}``, blank
separators and ``:ok`` comments.  Only lines starting exactly with ``data: ``
(lower case, one space) carry a payload; every other line is ignored.  Lines
are handled one by one, so a multi-line event is not joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.json import is_json_value
from wikipulse.schemas import FEED_LINE_SCHEMA

DATA_PREFIX = "data: "


def read_feed_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read a captured feed as ``line_id, value``.

    With ``fmt="text"`` each line of the files is one row and ``line_id`` is the
    line's position in file order (file name, byte offset of the split, then
    position inside the split), numbered after a range-partitioned sort rather
    than on one task; ids increase in file order but are not dense.  Other
    formats must already hold the two columns.
    """
    if fmt != "text":
        return spark.read.format(fmt).schema(FEED_LINE_SCHEMA).load(path)
    lines = spark.read.text(path).select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    return lines.orderBy("_file", "_block", "_pos").select(F.monotonically_increasing_id().alias("line_id"), "value")


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("value").startswith(DATA_PREFIX)).select(
        "line_id", F.substr("value", F.lit(len(DATA_PREFIX) + 1)).alias("_payload")
    )


def split_feed(lines: DataFrame) -> DataFrame:
    """Data lines with their payload text and whether it is one valid JSON value: ``line_id, payload, valid``."""
    return _data_lines(lines).select("line_id", F.col("_payload").alias("payload"), is_json_value("_payload").alias("valid"))


def sse_payloads(lines: DataFrame) -> DataFrame:
    """Kept payloads: ``line_id, raw_json`` with the text exactly as in the line.

    A payload is kept when it is one JSON value of any kind (``42`` and ``null``
    too), white space around it allowed, NaN/Infinity literals and repeated keys
    accepted, any other trailing text rejected.
    """
    return split_feed(lines).where("valid").select("line_id", F.col("payload").alias("raw_json"))


def sse_rejects(lines: DataFrame) -> DataFrame:
    """Data lines whose payload is not valid JSON (an empty payload included): ``line_id, raw_text``."""
    return split_feed(lines).where(~F.col("valid")).select("line_id", F.col("payload").alias("raw_text"))
