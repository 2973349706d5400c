WITH partitions AS (
    SELECT table_name, ts_hour, par_a, count(*) AS files,
           count(*) FILTER (file_size_in_bytes < 384 * 1048576) AS small,
           count(*) FILTER (file_size_in_bytes > 921.6 * 1048576) AS oversized
    FROM data_files
    WHERE removed_snapshot_id IS NULL
    GROUP BY ALL
)
SELECT table_name, (TIMESTAMP '1970-01-01' + to_hours(ts_hour))::DATE AS ts_day,
       sum(files)::BIGINT AS file_count, sum(small)::BIGINT AS small_files,
       sum(oversized)::BIGINT AS oversized_files, count(*) AS partition_count,
       min(files) AS min_partition_files, max(files) AS max_partition_files,
       count(*) FILTER (files = 1) AS one_file_partitions,
       count(*) FILTER (files = 1 AND small = 1) AS one_small_file_partitions,
       CASE WHEN file_count <= 5000 THEN 'safe' WHEN file_count >= 30000 THEN 'danger'
            ELSE 'caution' END AS level
FROM partitions
GROUP BY 1, 2
