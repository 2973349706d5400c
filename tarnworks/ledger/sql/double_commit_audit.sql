WITH receipts AS (
    SELECT table_name, summary['batch_id'] AS batch_id, snapshot_id, committed_at, operation
    FROM table_snapshots
    WHERE summary['batch_id'] <> ''
), appends AS (
    SELECT *, count(*) OVER batch AS commits,
           first(snapshot_id) OVER (batch ORDER BY committed_at, snapshot_id) AS first_snapshot_id
    FROM receipts
    WHERE operation = 'append'
    WINDOW batch AS (PARTITION BY table_name, batch_id)
)
SELECT a.table_name, batch_id, commits, first_snapshot_id,
       (SELECT count(*) FROM job_history j
        WHERE j.table_name = a.table_name AND stat_desc = batch_id) AS jobs,
       count(file_path) AS extra_files, coalesce(sum(record_count), 0)::BIGINT AS extra_records,
       coalesce(sum(file_size_in_bytes), 0)::BIGINT AS extra_bytes
FROM appends a LEFT JOIN data_files ON added_snapshot_id = snapshot_id
WHERE snapshot_id <> first_snapshot_id
GROUP BY 1, 2, 3, 4
