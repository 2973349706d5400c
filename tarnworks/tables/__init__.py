"""Partitioned Parquet tables with atomic commits, tagged with batch IDs for idempotency."""
