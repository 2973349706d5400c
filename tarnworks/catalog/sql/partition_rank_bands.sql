WITH partitions AS (
    SELECT table_name, (TIMESTAMP '1970-01-01' + to_hours(ts_hour))::DATE AS ts_day,
           count(*) AS files, sum(file_size_in_bytes)::BIGINT AS size,
           row_number() OVER (PARTITION BY table_name, ts_day ORDER BY size DESC, ts_hour, par_a)
               AS place
    FROM data_files
    WHERE removed_snapshot_id IS NULL
    GROUP BY table_name, ts_hour, par_a
)
SELECT table_name, ts_day,
       CASE WHEN place <= 50 THEN 'top' WHEN place <= 60 THEN 'middle' ELSE 'tail' END AS band,
       count(*) AS partition_count, sum(files)::BIGINT AS file_count,
       sum(size)::BIGINT AS total_size, min(size) AS min_size, max(size) AS max_size,
       count(*) FILTER (files = 1) AS one_file_partitions
FROM partitions
GROUP BY ALL
