SELECT f.table_name, ts_hour, par_a,
       TIMESTAMP '1970-01-01' + to_hours(ts_hour)
           + to_minutes(if(table_group = 'hourly', 105, 1500)) AS scheduled_at,
       count(*) AS late_files, sum(file_size_in_bytes)::BIGINT AS late_bytes,
       max(committed_at) AS last_commit_at
FROM data_files f
JOIN lake_tables USING (table_name)
JOIN table_snapshots ON snapshot_id = added_snapshot_id
WHERE removed_snapshot_id IS NULL AND operation = 'append' AND committed_at > scheduled_at
GROUP BY ALL
