WITH judged AS (
    SELECT *, nullif(summary['batch_id'], '') AS batch_id,
           committed_at < TIMESTAMP '2025-06-07 03:00:00'
           AND row_number() OVER (PARTITION BY table_name
                                  ORDER BY committed_at DESC, snapshot_id DESC) > 1 AS expires
    FROM table_snapshots
), freeing AS (
    SELECT table_name, snapshot_id AS removed_snapshot_id
    FROM judged
    QUALIFY expires OR row_number() OVER (PARTITION BY table_name, expires
                                          ORDER BY committed_at, snapshot_id) = 1
), freed AS (
    SELECT table_name, count(*) AS files, sum(file_size_in_bytes) AS bytes
    FROM data_files JOIN freeing USING (table_name, removed_snapshot_id)
    GROUP BY ALL
)
SELECT table_name, count(*) FILTER (expires) AS expired_snapshots,
       count(*) FILTER (NOT expires) AS kept_snapshots,
       min(committed_at) FILTER (NOT expires) AS oldest_kept_at,
       count(DISTINCT batch_id) - count(DISTINCT batch_id) FILTER (NOT expires) AS receipts_lost,
       coalesce(max(files), 0) AS freed_files, coalesce(max(bytes), 0)::BIGINT AS freed_bytes
FROM judged LEFT JOIN freed USING (table_name)
GROUP BY ALL
