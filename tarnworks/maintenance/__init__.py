"""Compaction, snapshot expiry and orphan file detection."""
