WITH placed AS (
    SELECT *, sum(file_size_in_bytes) OVER (PARTITION BY table_name, ts_hour, par_a
                                            ORDER BY file_path) - file_size_in_bytes AS earlier
    FROM data_files
    WHERE removed_snapshot_id IS NULL
)
SELECT max_group_gib, table_name, ts_hour, par_a,
       floor(earlier / (max_group_gib * 2 ^ 30))::BIGINT AS group_no, count(*) AS input_files,
       sum(file_size_in_bytes)::BIGINT AS input_bytes, min(file_path) AS first_path,
       greatest(ceil(input_bytes / 2 ^ 29), 1)::BIGINT AS output_files,
       input_bytes / output_files < 384 * 1048576 AS leaves_small
FROM placed, (VALUES (10), (100)) limits(max_group_gib)
GROUP BY 1, 2, 3, 4, 5
