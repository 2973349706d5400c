WITH receipts AS (
    SELECT table_name, summary['batch_id'] AS batch_id, snapshot_id, committed_at, operation
    FROM table_snapshots
    WHERE summary['batch_id'] <> ''
)
SELECT conn_id, k_1, k_2, k_3, ts, table_name, status, batch_id, count(*) AS commits,
       first(snapshot_id ORDER BY committed_at, snapshot_id) AS snapshot_id,
       min(committed_at) AS committed_at
FROM job_history JOIN receipts USING (table_name)
WHERE batch_id = stat_desc AND status IN ('FAILURE', 'WAIT_SCHEDULING')
GROUP BY ALL
