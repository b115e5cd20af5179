"""Declared schemas, table readers and ingest jobs for the support tables."""
