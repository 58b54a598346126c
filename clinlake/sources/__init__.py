"""Readers and writers: stored Parquet tables and raw NDJSON export lines."""
