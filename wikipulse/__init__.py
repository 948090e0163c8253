"""Spark-native ingest and analytics for streams of wiki page-change events.

The library turns a log of JSON change messages (or a captured server-sent-events
feed) into typed event tables, and analyses the stored history: activity per wiki
and user, unusually large edits, z-score anomalies, trending pages, edit wars,
likely reverts, k-means clustering of editors and dashboard-ready summaries.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst can prune, push down and plan it; I/O lives in
:mod:`wikipulse.sources` and the whole jobs in :mod:`wikipulse.plans` and
:mod:`wikipulse.streaming`.
"""

__version__ = "0.1.0"
