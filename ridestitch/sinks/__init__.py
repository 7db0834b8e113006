"""Parquet table sinks with atomic, idempotent writes."""
