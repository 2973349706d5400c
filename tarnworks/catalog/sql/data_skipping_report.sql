WITH files AS (
    SELECT *, TIMESTAMP '1970-01-01' + to_hours(ts_hour) AS starts,
           starts + to_hours(if(table_group = 'daily', 24, 1)) AS ends
    FROM data_files LEFT JOIN lake_tables USING (table_name)
    WHERE removed_snapshot_id IS NULL
), pairs AS (
    SELECT query_id, file_path, file_size_in_bytes AS bytes,
           coalesce(starts < ts_until AND ends > ts_from, true)
           AND (par_a_func IS NOT NULL OR par_a_in IS NULL OR list_contains(par_a_in, par_a))
               AS in_partition,
           in_partition AND coalesce(sort_a >= sort_a_lower AND sort_a <= sort_a_upper
                                     AND sort_c >= sort_c_lower AND sort_c <= sort_c_upper, true)
               AS in_result
    FROM query_log LEFT JOIN files USING (table_name)
)
SELECT query_id, count(file_path) AS total_files,
       count(file_path) FILTER (in_partition) AS partition_files,
       count(file_path) FILTER (in_result) AS result_files,
       total_files - result_files AS skipped_files,
       coalesce(sum(bytes) FILTER (in_result), 0)::BIGINT AS result_bytes,
       coalesce(sum(ceil(bytes / 134217728)) FILTER (in_result), 0)::BIGINT AS splits,
       100 * skipped_files / nullif(total_files, 0) AS skip_pct
FROM pairs
GROUP BY query_id
