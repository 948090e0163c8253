"""Named jobs over a folder of stored tables, one function per job.

Each function takes a session and a folder holding the tables as Parquet
(``<folder>/<table>.parquet``) and returns the job's result as a lazy DataFrame.
Jobs that write tables (quarantines, merged stores, saved results) write them
under a fresh folder inside the cluster's shared folder and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators import activity, changes, clustering, completeness, editors, edits, keys, pages, payloads, quality, reporting, windows
from wikipulse.plans import backfill, batch, incremental, refresh
from wikipulse.plans.routing import write_event_tables
from wikipulse.schemas import EDIT_KEY
from wikipulse.sources import feed, publish
from wikipulse.session import new_work_dir
from wikipulse.sources.messages import read_message_log
from wikipulse.sources.messages import read_messages as _read_messages
from wikipulse.sources.tables import TableStore
from wikipulse.sources.versions import merge_into_version, read_version


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _base(spark, folder):
    return table(spark, folder, "events_base")


def _edits(spark, folder):
    return table(spark, folder, "events_edit")


#: Session setting: how many tasks to deal the message log over before parsing; unset, its own splits are kept.
LOG_PARTITIONS = "spark.wikipulse.log.partitions"


def _messages(spark, folder):
    partitions = spark.conf.get(LOG_PARTITIONS, None)
    return read_message_log(
        spark, f"{folder.rstrip('/')}/messages.parquet", partitions=int(partitions) if partitions else None
    )


# -- activity and windows over the stored base table -------------------------------------------


def wiki_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per wiki, all types and bots included."""
    return activity.wiki_counts(_base(spark, folder))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Events per human user (bot flag false) across all wikis."""
    return activity.user_activity(_base(spark, folder))


def active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct human users per wiki and overall."""
    return activity.active_users_approx(_base(spark, folder))


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with more than five events in a ten-minute window."""
    return windows.trending_pages(_base(spark, folder))


def trending_pages_by_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """Trending pages keyed by wiki and title."""
    return windows.trending_pages(_base(spark, folder), page_key=("wiki", "title"))


def edit_wars(spark: SparkSession, folder: str) -> DataFrame:
    """Title windows of five minutes with more than three users and eight events."""
    return windows.edit_wars(_base(spark, folder))


def edit_wars_by_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """Edit wars keyed by wiki and title."""
    return windows.edit_wars(_base(spark, folder), page_key=("wiki", "title"))


def edit_wars_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Edit wars with an estimated distinct-user count (one shuffle fewer)."""
    return windows.edit_wars(_base(spark, folder), approx_rsd=0.02)


# -- edit sizes ---------------------------------------------------------------------------------


def edit_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored edit with its absolute size change."""
    return edits.edit_sizes(_edits(spark, folder))


def suspicious_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Edits adding or removing more than 5000 bytes."""
    return edits.suspicious_edits(_edits(spark, folder))


def edit_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of edit size changes."""
    return edits.edit_size_stats(_edits(spark, folder))


def size_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Edits more than three standard deviations above the mean size change."""
    return edits.size_anomalies(_edits(spark, folder))


def previous_edit_size(spark: SparkSession, folder: str) -> DataFrame:
    """Every edit with the size change of its page's preceding edit."""
    return edits.previous_edit_size(_edits(spark, folder))


def reverts(spark: SparkSession, folder: str) -> DataFrame:
    """Edits within 50 bytes of the preceding edit's size change on the same title."""
    return edits.reverts(_edits(spark, folder))


def reverts_by_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """Likely reverts with pages keyed by wiki and title."""
    return edits.reverts(_edits(spark, folder), page_key=("wiki", "title"))


def reverts_opposite_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Likely reverts whose change undoes the preceding one in the opposite direction."""
    return edits.reverts(_edits(spark, folder), opposite_sign=True)


# -- clustering ---------------------------------------------------------------------------------


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean size change per user, the clustering feature."""
    return clustering.user_features(_edits(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """User features packed into a vector (as an array of doubles)."""
    return clustering.feature_vectors(clustering.user_features(_edits(spark, folder)), as_array=True)


def user_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster editors and save the cluster table; returns it read back."""
    store = TableStore(new_work_dir(spark, "user-clusters"))
    store.write(clustering.user_clusters(_edits(spark, folder)), "analytics_user_clusters", mode="overwrite")
    return store.read(spark, "analytics_user_clusters")


def cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and size of each editor cluster."""
    return clustering.cluster_centres(_edits(spark, folder))


# -- dashboard ----------------------------------------------------------------------------------


def overview_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPIs over the whole result tables."""
    base = _base(spark, folder)
    return reporting.overview_metrics(activity.wiki_counts(base), activity.user_activity(base))


def top_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most active human users."""
    return reporting.top_active_users(activity.user_activity(_base(spark, folder)))


def top_trending_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 busiest trending page windows."""
    return reporting.top_trending_windows(windows.trending_pages(_base(spark, folder)))


def panel_wiki_events(spark: SparkSession, folder: str) -> DataFrame:
    """Data of the events-per-wiki chart."""
    return reporting.panel_wiki_events(activity.wiki_counts(_base(spark, folder)))


def panel_trending_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Data of the trending chart: trending windows summed per title."""
    return reporting.panel_trending_titles(windows.trending_pages(_base(spark, folder)))


def panel_edit_war_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Data of the edit-war chart."""
    return reporting.panel_edit_war_titles(windows.edit_wars(_base(spark, folder)))


def panel_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Data of the anomaly table."""
    return reporting.panel_anomalies(edits.size_anomalies(_edits(spark, folder)))


# -- keys and ranges ----------------------------------------------------------------------------


def events_in_range(spark: SparkSession, folder: str, since=None, until=None) -> DataFrame:
    """Stored events with since <= event_time < until (whole table by default)."""
    return keys.events_in_range(_base(spark, folder), since, until)


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One stored edit per (wiki, revision_new), the latest winning."""
    return keys.latest_by_key(_edits(spark, folder), EDIT_KEY, "event_time")


def merge_edits_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert edits routed from the message log into the stored edit table; returns the table that readers now find."""
    table = f"{new_work_dir(spark, 'edit-store')}/events_edit"
    incoming = changes.edit_events(changes.changes_from_messages(_messages(spark, folder)))
    merge_into_version(_edits(spark, folder), incoming, table, EDIT_KEY)
    return read_version(spark, table)


def save_results_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Save wiki counts twice with mode overwrite; the table holds one result."""
    store = TableStore(new_work_dir(spark, "results"))
    result = activity.wiki_counts(_base(spark, folder))
    store.write(result, "analytics_wiki_counts", mode="overwrite")
    store.write(result, "analytics_wiki_counts", mode="overwrite")
    return store.read(spark, "analytics_wiki_counts")


# -- the message log ----------------------------------------------------------------------------


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message log from its earliest position, one row per distinct message."""
    return _read_messages(_messages(spark, folder), starting="earliest")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message values as UTF-8 text with log time, offset and partition."""
    return changes.decode_messages(_messages(spark, folder))


def flatten_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen change columns of every message."""
    return changes.changes_from_messages(_messages(spark, folder))


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """List malformed messages and save them to a quarantine table; returns it read back."""
    store = TableStore(new_work_dir(spark, "quarantine"))
    store.write(changes.malformed_messages(_messages(spark, folder)), "malformed_messages", mode="overwrite")
    return store.read(spark, "malformed_messages")


def base_events(spark: SparkSession, folder: str) -> DataFrame:
    """Common columns of every message, broken ones included."""
    return changes.base_events(changes.changes_from_messages(_messages(spark, folder)))


def edit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Edit messages routed to the edit table's columns."""
    return changes.edit_events(changes.changes_from_messages(_messages(spark, folder)))


def log_events(spark: SparkSession, folder: str) -> DataFrame:
    """Log messages routed to the log table's columns."""
    return changes.log_events(changes.changes_from_messages(_messages(spark, folder)))


def new_page_events(spark: SparkSession, folder: str) -> DataFrame:
    """Page creations routed to the new-page table's columns."""
    return changes.new_page_events(changes.changes_from_messages(_messages(spark, folder)))


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every message archived as text with its log time and offset."""
    return changes.raw_events(changes.changes_from_messages(_messages(spark, folder)))


def payload_time_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change records timed by the payload's change time."""
    return changes.payload_time_changes(_messages(spark, folder))


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each route receives in one ingest of the log."""
    return changes.route_counts(changes.changes_from_messages(_messages(spark, folder)))


def trending_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship slice: raw messages -> decoded -> parsed -> base rows -> trending pages."""
    base = changes.base_events(changes.changes_from_messages(_messages(spark, folder)))
    return windows.trending_pages(base)


# -- captured feeds and publishing --------------------------------------------------------------


def _feed(spark, folder):
    return table(spark, folder, "feed_lines")


def sse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Valid JSON payloads of a captured feed's data lines."""
    return feed.sse_payloads(_feed(spark, folder))


def sse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of a captured feed whose payload is not valid JSON."""
    return feed.sse_rejects(_feed(spark, folder))


def capture_feed_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Producer job: publish each valid payload once, unkeyed, in line order; quarantine rejects.

    Returns the written message log read back: ``line_id, value`` (text), ``key``.
    """
    work = new_work_dir(spark, "capture")
    split = feed.split_feed(_feed(spark, folder)).persist()
    try:
        payloads = split.where("valid").select("line_id", F.col("payload").alias("raw_json"))
        publish.publish(publish.as_messages(payloads, keep=("line_id",)), f"{work}/log", order_by=["line_id"])
        rejects = split.where(~F.col("valid")).select("line_id", F.col("payload").alias("raw_text"))
        rejects.write.mode("errorifexists").parquet(f"{work}/rejects")
    finally:
        split.unpersist()
    log = spark.read.parquet(f"{work}/log")
    return log.select("line_id", F.col("value").cast("string").alias("value"), "key")


def ingest_feed_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a captured feed: payload time and id, five tables written, rejects quarantined.

    Returns the base rows with the source ``line_id``.
    """
    work = new_work_dir(spark, "feed-ingest")
    split = feed.split_feed(_feed(spark, folder)).persist()
    try:
        split.where(~F.col("valid")).select("line_id", F.col("payload").alias("raw_text")).write.parquet(
            f"{work}/rejects"
        )
        kept = changes.changes_from_payloads(split.where("valid").select("line_id", F.col("payload").alias("raw_json")))
        write_event_tables(kept, TableStore(f"{work}/tables"), mode="overwrite")
    finally:
        split.unpersist()
    return kept.select("line_id", *changes.BASE_COLUMNS)


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw archive of the message log to a new folder; returns it read back as ``value, key``."""
    work = new_work_dir(spark, "publish")
    raw = changes.raw_events(changes.changes_from_messages(_messages(spark, folder)))
    publish.publish(publish.as_messages(raw), f"{work}/topic")
    return spark.read.parquet(f"{work}/topic").select(F.col("value").cast("string").alias("value"), "key")


def rebuild_tables_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the message log as raw rows, then rebuild the typed tables from that archive.

    Returns the rebuilt base table read back.
    """
    store = TableStore(new_work_dir(spark, "backfill"))
    archive = changes.raw_events(changes.changes_from_messages(_messages(spark, folder)))
    store.write(archive, "raw_events", mode="overwrite")
    backfill.rebuild_tables_from_raw(store.read(spark, "raw_events"), store)
    return store.read(spark, "events_base").select(*changes.BASE_COLUMNS)


# -- whole batch jobs ---------------------------------------------------------------------------


def batch_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and save the eight analyses over the stored tables; ``table_name, row_count``."""
    store = TableStore(new_work_dir(spark, "analytics"))
    return batch.run_analytics(spark, _base(spark, folder), _edits(spark, folder), store)


def daily_analytics(spark: SparkSession, folder: str, since=None, until=None) -> DataFrame:
    """The eight analyses over one UTC day (by default the day of the earliest stored event)."""
    base = _base(spark, folder)
    if since is None and until is None:
        since, until = batch.first_day(base)
    store = TableStore(new_work_dir(spark, "daily"))
    return batch.run_analytics(spark, base, _edits(spark, folder), store, since=since, until=until)


def incremental_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Save four analyses of the stored history, then add the message log to them without reading the history again."""
    store = TableStore(new_work_dir(spark, "incremental"))
    incremental.update_analytics(spark, _base(spark, folder), store, "history")
    incremental.update_analytics(spark, base_events(spark, folder), store, "message log")
    return incremental.read_results(spark, store)


def dashboard_refresh(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """Everything the dashboard shows, saved for it: three KPIs and four bounded panels.

    KPIs come from whole result tables; each panel is fetched as its ``n`` top
    rows in a fixed order.  Returns ``item, value``: the KPI values and the
    number of rows each panel holds.
    """
    return refresh.dashboard_refresh(spark, _base(spark, folder), _edits(spark, folder), TableStore(new_work_dir(spark, "dashboard")), n)


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log into the event tables, then run the eight analyses on them."""
    return refresh.end_to_end_refresh(spark, f"{folder.rstrip('/')}/messages.parquet", new_work_dir(spark, "refresh"))


# -- data quality of the log --------------------------------------------------------------------


def replayed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload ids delivered in more than one message."""
    return quality.replayed_payloads(_messages(spark, folder))


def event_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Lag of log time behind change time per wiki and hour."""
    return quality.event_lateness(_messages(spark, folder))


def hourly_edit_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Edits and bytes changed per wiki, hour and bot flag, from the log."""
    return quality.hourly_edit_volume(changes.changes_from_messages(_messages(spark, folder)))


def title_form_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Unicode-form collisions among the titles of the message log, as it arrives."""
    return quality.title_form_collisions(changes.base_events(changes.changes_from_messages(_messages(spark, folder))))


def editing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Editing sessions per user, split by idle gaps of more than 30 minutes."""
    return activity.editing_sessions(_base(spark, folder))


def editing_sessions_by_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """Editing sessions per user and wiki, split by idle gaps of more than 30 minutes."""
    return activity.editing_sessions(_base(spark, folder), by=("user", "wiki"))


def trending_pages_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Trending pages of the message log with titles compared in NFC form."""
    return windows.trending_pages_normalized(changes.base_events(changes.changes_from_messages(_messages(spark, folder))))


def edit_wars_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Edit wars of the message log with titles compared in NFC form."""
    return windows.edit_wars_normalized(changes.base_events(changes.changes_from_messages(_messages(spark, folder))))


def bot_share_by_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """Share of events and bytes changed that come from bots, per wiki and hour, from the log."""
    return quality.bot_share_by_wiki(changes.changes_from_messages(_messages(spark, folder)))


# -- completeness, and pages and editors across history and log ----------------------------------


def missing_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets that were never delivered, with the log times around them."""
    return completeness.missing_offsets(_messages(spark, folder))


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the log's payloads with its JSON types, and since when it is sent."""
    return payloads.payload_fields(_messages(spark, folder))


def lost_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Edits that reached only one of the two stored tables."""
    return completeness.lost_edits(_base(spark, folder), _edits(spark, folder))


def back_and_forth_editors(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users who replaced each other's revisions of a page."""
    return editors.back_and_forth_editors(_edits(spark, folder))


def consistent_large_editors(spark: SparkSession, folder: str) -> DataFrame:
    """Users who keep making large edits, over stored history and message log."""
    return editors.consistent_large_editors(_edits(spark, folder).unionByName(edit_events(spark, folder)))


def editor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many users first seen on a day come back, over stored history, message log and captured feed."""
    captured = changes.base_events(changes.changes_from_payloads(sse_payloads(spark, folder)))
    return editors.editor_retention(_base(spark, folder).unionByName(base_events(spark, folder)).unionByName(captured))


def daily_page_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Events per page and day, and the change from the day before, over stored history and message log."""
    return pages.daily_page_trends(_base(spark, folder).unionByName(base_events(spark, folder)))


def new_page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Route the message log into tables once, then find later edits and deletions of its new pages."""
    store = TableStore(new_work_dir(spark, "new-pages"))
    write_event_tables(changes.changes_from_messages(_messages(spark, folder)), store, mode="error", routes=("new", "edit", "log"))
    return pages.new_page_outcomes(*(store.read(spark, name) for name in ("events_new", "events_edit", "events_log")))
