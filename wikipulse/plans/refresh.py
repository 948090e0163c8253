"""Refresh jobs: ingest then analyse, and the dashboard's data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators import activity, edits, reporting, windows
from wikipulse.plans.batch import run_analytics
from wikipulse.sources.messages import read_message_stream
from wikipulse.sources.tables import TableStore
from wikipulse.streaming.ingest import read_event_table, start_ingest


def end_to_end_refresh(spark: SparkSession, messages_path: str, work_dir: str, fmt: str = "parquet") -> DataFrame:
    """Drain the message log into the five event tables, then recompute and save the eight analyses.

    Returns ``table_name, row_count`` of the result tables.
    """
    events = TableStore(f"{work_dir}/events")
    query = start_ingest(
        read_message_stream(spark, messages_path, fmt=fmt), events, f"{work_dir}/checkpoint", trigger={"availableNow": True}
    )
    query.awaitTermination()
    base = read_event_table(spark, events, "base")
    edit_rows = read_event_table(spark, events, "edit")
    return run_analytics(spark, base, edit_rows, TableStore(f"{work_dir}/results"))


def dashboard_refresh(spark: SparkSession, base: DataFrame, edit_rows: DataFrame, store: TableStore, n: int = 200) -> DataFrame:
    """Save the three KPIs and the four chart panels, each panel bounded to ``n`` rows.

    KPIs are computed over whole result tables, never over a display fetch.
    Panels are fetched in a fixed order (largest measure first, then the other
    columns) so the bounded fetch is reproducible.  Returns ``item, value``.
    """
    base = base.select("event_time", "title", "user", "wiki", "bot").persist(StorageLevel.MEMORY_AND_DISK)
    edit_rows = edit_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Read each input once, then save the KPIs and panels as concurrent jobs.
        base.count()
        edit_rows.count()
        counts = activity.wiki_counts(base)
        users = activity.user_activity(base)
        panels = reporting.dashboard_panels(
            counts, windows.trending_pages(base), windows.edit_wars(base), edits.size_anomalies(edit_rows)
        )
        order = {
            "wiki_events": [F.col("event_count").desc(), F.col("wiki").asc_nulls_last()],
            "trending_titles": [F.col("edit_count").desc(), F.col("title").asc_nulls_last()],
            "edit_war_titles": [
                F.col("total_edits").desc(), F.col("unique_users").desc(), F.col("title").asc_nulls_last()
            ],
            "anomalies": [
                F.col("z_score").desc(), F.col("wiki").asc_nulls_last(), F.col("title").asc_nulls_last(),
                F.col("user").asc_nulls_last(),
            ],
        }
        outputs = {"dashboard_kpis": reporting.overview_metrics(counts, users)}
        outputs.update({f"dashboard_{name}": reporting.top_rows(panel, order[name], n) for name, panel in panels.items()})
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            list(pool.map(lambda item: store.write(item[1], item[0], mode="overwrite"), outputs.items()))
    finally:
        base.unpersist()
        edit_rows.unpersist()
    saved_kpis = store.read(spark, "dashboard_kpis")
    items = saved_kpis.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("item"), F.col(c).cast("bigint").alias("value")) for c in saved_kpis.columns]
            )
        ).alias("kv")
    ).select("kv.item", "kv.value")
    for name in panels:
        items = items.unionByName(
            store.read(spark, f"dashboard_{name}").agg(F.count(F.lit(1)).alias("value")).select(
                F.lit(f"panel_{name}").alias("item"), "value"
            )
        )
    return items
