SELECT query_id, table_name,
       100 * (physical_rows - output_rows) / nullif(physical_rows, 0) AS filtered_pct,
       cpu_ms / nullif(scheduled_ms, 0) AS cpu_utilisation,
       physical_bytes / nullif(logical_bytes, 0) AS physical_to_logical,
       ['cpu', 'even', 'io'][sign(blocked_ms - cpu_ms) + 2] AS bottleneck
FROM query_log
WHERE elapsed_ms IS NOT NULL
