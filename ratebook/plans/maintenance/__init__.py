"""Maintenance jobs for the time-series store: merge, deduplication, purge and compaction."""
