"""Pruned scans of the fact table, and reports on the query log."""
