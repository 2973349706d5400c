WITH partitions AS (
    SELECT table_name, ts_hour, par_a, count(*) AS file_count,
           sum(file_size_in_bytes)::BIGINT AS total_size
    FROM data_files
    WHERE removed_snapshot_id IS NULL
    GROUP BY ALL
)
SELECT table_name, (row_number() OVER by_size)::INT AS size_rank, ts_hour, par_a, file_count,
       total_size,
       sum(total_size) OVER by_size / nullif(sum(total_size) OVER (PARTITION BY table_name), 0)
           AS cumulative_share
FROM partitions
WINDOW by_size AS (PARTITION BY table_name ORDER BY total_size DESC, ts_hour, par_a)
QUALIFY size_rank <= 50
