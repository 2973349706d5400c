SELECT DISTINCT file_path, f.table_name, ts_hour, par_a, record_count, file_size_in_bytes,
       size_bytes AS stored_bytes,
       CASE WHEN size_bytes IS NULL THEN 'missing'
            WHEN size_bytes = 0 THEN 'empty'
            ELSE 'other_size' END AS problem
FROM data_files f LEFT JOIN storage_listing USING (file_path)
WHERE removed_snapshot_id IS NULL AND size_bytes IS DISTINCT FROM file_size_in_bytes
