WITH hours AS (
    SELECT table_name, ts_hour, sum(file_size_in_bytes)::BIGINT AS total_bytes
    FROM data_files JOIN lake_tables USING (table_name)
    WHERE removed_snapshot_id IS NULL AND table_group = 'hourly'
    GROUP BY ALL
)
SELECT h.*, p.total_bytes AS previous_bytes,
       h.total_bytes / nullif(p.total_bytes, 0) AS growth_ratio,
       avg(h.total_bytes) OVER (PARTITION BY h.table_name, (h.ts_hour % 24 + 24) % 24)
           AS usual_bytes,
       max(h.total_bytes) OVER (PARTITION BY h.table_name ORDER BY h.ts_hour) AS peak_bytes,
       CASE WHEN h.total_bytes >= 100 * 2 ^ 30 THEN 'redesign'
            WHEN h.total_bytes >= 55 * 2 ^ 30 THEN 'size_dynamically' ELSE 'ok' END AS level
FROM hours h LEFT JOIN hours p ON p.table_name = h.table_name AND p.ts_hour = h.ts_hour - 1
