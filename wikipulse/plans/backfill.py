"""Backfill: rebuild the typed event tables from the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.json import parse_payload
from wikipulse.operators.changes import flatten_changes
from wikipulse.plans.routing import write_event_tables
from wikipulse.sources.tables import TableStore


def changes_from_raw(raw: DataFrame) -> DataFrame:
    """Change records from archive rows ``event_time, id, raw_json``; time and id come from the archive."""
    parsed = raw.select(
        parse_payload("raw_json").alias("data"),
        "event_time",
        F.col("id").alias("kafka_id"),
        F.lit(None).cast("int").alias("partition"),
        "raw_json",
    )
    return flatten_changes(parsed)


def rebuild_tables_from_raw(raw: DataFrame, store: TableStore) -> None:
    """Replace the base, edit, log and new-page tables with ones rebuilt from the archive.

    Each table is overwritten, so a rerun gives identical tables.
    """
    write_event_tables(changes_from_raw(raw), store, mode="overwrite", routes=("base", "edit", "log", "new"))
