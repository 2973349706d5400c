"""Load, compact, query and audit large time-partitioned tables with PySpark."""

__version__ = "0.1.0"
