"""Append and recovery jobs, and validation of the loaded data."""
