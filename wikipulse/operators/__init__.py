"""DataFrame operators: routing, activity, windows, edits, keys, clustering, reporting."""
