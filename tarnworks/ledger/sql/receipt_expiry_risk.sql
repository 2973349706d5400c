WITH receipts AS (
    SELECT table_name, summary['batch_id'] AS batch_id, snapshot_id, committed_at, operation
    FROM table_snapshots
    WHERE summary['batch_id'] <> ''
)
SELECT table_name, batch_id, count(DISTINCT (conn_id, k_1, k_2, k_3, ts)) AS unfinished_jobs,
       count(DISTINCT (conn_id, k_1, k_2, k_3, ts)) FILTER (ts < '20250608000000000')
           AS beyond_recovery,
       max(committed_at) + INTERVAL 3 DAY AS expires_at,
       expires_at < TIMESTAMP '2025-06-10 04:00:00' AS overdue
FROM job_history JOIN receipts USING (table_name)
WHERE batch_id = stat_desc AND status IN ('WAIT_SCHEDULING', 'IN_PROGRESS', 'FAILURE')
GROUP BY 1, 2
