"""Profiling and recommendations for choosing partitioning, sort orders and file settings."""
