"""SQL predicates for filtering runs by ``job_kind``."""

IS_HOURLY_COMPACTION = "job_kind = 'hourly_compaction'"
IS_COMPACTION = "job_kind IN ('hourly_compaction', 'daily_compaction')"
IS_LOAD = "job_kind IN ('append', 'recovery')"
