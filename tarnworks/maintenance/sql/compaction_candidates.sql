SELECT file_path, table_name, ts_hour, par_a, file_size_in_bytes,
       CASE WHEN file_size_in_bytes < 384 * 1048576 THEN 'small'
            WHEN file_size_in_bytes > 921.6 * 1048576 THEN 'too_large'
            ELSE 'good' END AS reason,
       reason <> 'good'
       AND count(*) FILTER (reason <> 'good') OVER (PARTITION BY table_name, ts_hour, par_a) >= 5
           AS selected
FROM data_files
WHERE removed_snapshot_id IS NULL
