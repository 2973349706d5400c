SELECT f.table_name, ts_hour, count(*) AS compacted_files,
       count(*) FILTER (file_size_in_bytes < 384 * 1048576) AS small_files,
       min(file_size_in_bytes) AS min_file_bytes,
       list_sort(list(DISTINCT par_a) FILTER (file_size_in_bytes < 384 * 1048576)) AS par_a_values
FROM data_files f
JOIN lake_tables USING (table_name)
JOIN table_snapshots ON snapshot_id = added_snapshot_id
WHERE removed_snapshot_id IS NULL AND table_group = 'hourly' AND operation = 'replace'
GROUP BY 1, 2
HAVING small_files >= 3
