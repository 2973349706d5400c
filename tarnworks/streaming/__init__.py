"""Structured Streaming jobs for incoming records and status updates."""
