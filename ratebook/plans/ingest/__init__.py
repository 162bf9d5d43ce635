"""Ingestion of raw text files into typed tables, with malformed records quarantined."""
