"""What payloads are made of: every field that the feed sends, with its JSON types and since when."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikipulse.functions.json import utf8_text
from wikipulse.schemas import PAYLOAD_SCHEMA

JSON_TYPES = {str: "string", int: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
FLUSH_FIELDS = 1 << 16


def expected_types(schema: T.StructType = PAYLOAD_SCHEMA, above: str = "") -> dict[str, str]:
    """The JSON type of every field that ingest reads, by path."""
    found = {}
    for field in schema.fields:
        path = above + field.name
        if isinstance(field.dataType, T.StructType):
            found |= {path: "object", **expected_types(field.dataType, f"{path}.")}
        else:
            found[path] = {T.StringType: "string", T.BooleanType: "boolean"}.get(type(field.dataType), "number")
    return found


def fields(payload: dict) -> set[tuple[str, str]]:
    """(path, JSON type) of every field; objects are followed, arrays are not."""
    found, open_ = set(), [("", payload)]
    while open_:
        above, node = open_.pop()
        for key, value in node.items():
            found.add((above + key, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                open_.append((f"{above}{key}.", value))
    return found


def count_fields(batches):
    """Fields of a task's payloads with their numbers and first and last times, summed up before they leave it."""

    def number(text):
        return 0

    decoder = json.JSONDecoder(parse_int=number, parse_float=number, parse_constant=number)
    seen: dict[tuple[str, str], list[int]] = {}

    def table():
        paths = pa.array([path.encode("utf-8", "replace").decode() for path, _ in seen], pa.string())
        counts = [pa.array(x, pa.int64()) for x in zip(*seen.values())] or [pa.array([], pa.int64())] * 3
        return pa.RecordBatch.from_arrays([paths, pa.array([kind for _, kind in seen], pa.string()), *counts], ["path", "json_type", "n", "first", "last"])

    for batch in batches:
        for text, time in zip(*(c.to_pylist() for c in batch.columns)):
            try:
                payload, _ = decoder.raw_decode((text or "").lstrip(" \t\r\n"))
            except (ValueError, RecursionError):
                continue
            for field in fields(payload) if isinstance(payload, dict) else ():
                n, first, last = seen.get(field, (0, time, time))
                seen[field] = [n + 1, min(first, time), max(last, time)]
        if len(seen) > FLUSH_FIELDS:
            yield table()
            seen.clear()
    yield table()


def payload_fields(messages: DataFrame) -> DataFrame:
    """Every field path and JSON type in the payloads: path, json_type, messages, first_seen, last_seen, expected_type.

    Parsing turns a renamed field, or one of another type, into nulls without a word; here it shows, with the time since when.
    A path is the keys from the top joined by dots.  Counted are messages that start with a complete JSON object; the last
    of repeated keys holds, NaN is a number, and half of a surrogate pair in a key reads as ``?``.  Objects nested
    too deeply for Python's parser (about a thousand levels) are left out.  ``expected_type`` is what ingest reads there,
    null for fields that it ignores.  Each task passes on one row for each path and type, whatever the number of messages.
    """
    rows = messages.select(utf8_text("value"), F.unix_micros("timestamp"))
    counts = rows.mapInArrow(count_fields, "path string, json_type string, n long, first long, last long").groupBy("path", "json_type")
    found = counts.agg(F.sum("n").alias("messages"), F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen"))
    expected = F.create_map(*(F.lit(x) for pair in expected_types().items() for x in pair))
    return found.withColumn("expected_type", expected[F.col("path")])
