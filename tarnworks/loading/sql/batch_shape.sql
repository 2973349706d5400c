WITH batches AS (
    SELECT snapshot_id, s.table_name, committed_at, count(file_path) AS n,
           coalesce(sum(file_size_in_bytes), 0) AS bytes, count(DISTINCT ts_hour) AS periods
    FROM table_snapshots s LEFT JOIN data_files ON added_snapshot_id = snapshot_id
    WHERE operation = 'append'
    GROUP BY ALL
)
SELECT table_name, date_trunc('hour', committed_at) AS commit_hour, count(*) AS batches,
       sum(n)::BIGINT AS files, sum(bytes)::BIGINT AS total_bytes, avg(n) AS files_per_batch,
       avg(bytes) AS bytes_per_batch, sum(bytes) / nullif(sum(n), 0) AS avg_file_bytes,
       count(*) FILTER (periods > 1) AS straddling_batches
FROM batches
GROUP BY ALL
