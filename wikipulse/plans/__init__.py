"""Whole jobs built from the operators: batch analytics, refreshes and backfills."""
