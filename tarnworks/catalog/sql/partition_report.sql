SELECT table_name, ts_hour, par_a, count(*) AS file_count,
       sum(record_count)::BIGINT AS record_count, sum(file_size_in_bytes)::BIGINT AS total_size,
       min(file_size_in_bytes) AS min_file_bytes, avg(file_size_in_bytes) AS avg_file_bytes,
       max(file_size_in_bytes) AS max_file_bytes,
       total_size / nullif(sum(total_size) OVER (PARTITION BY table_name, ts_hour), 0) AS size_share
FROM data_files
WHERE removed_snapshot_id IS NULL
GROUP BY 1, 2, 3
