WITH receipts AS (
    SELECT table_name, summary['batch_id'] AS batch_id, snapshot_id, committed_at, operation
    FROM table_snapshots
    WHERE summary['batch_id'] <> ''
)
SELECT conn_id, k_1, k_2, k_3, ts, table_name, updated_at,
       date_sub('minute', updated_at, TIMESTAMP '2025-06-10 04:00:00') AS stuck_minutes,
       if(EXISTS (SELECT 1 FROM receipts r
                  WHERE r.table_name = j.table_name AND r.batch_id = j.stat_desc),
          'LOADED', 'NOT_LOADED') AS verdict,
       if(EXISTS (SELECT 1 FROM receipts r
                  WHERE r.table_name = j.table_name AND r.batch_id = j.stat_desc),
          'SUCCESS', 'WAIT_SCHEDULING') AS suggested_status
FROM job_history j
WHERE status = 'IN_PROGRESS' AND ts >= '20250608040000000'
  AND updated_at < TIMESTAMP '2025-06-10 02:00:00'
