"""Structured Streaming jobs: checkpointed ingest, live aggregates and previews."""
