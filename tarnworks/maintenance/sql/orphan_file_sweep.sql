SELECT DISTINCT *, date_sub('hour', modified_at, TIMESTAMP '2025-06-10 05:00:00') AS age_hours
FROM storage_listing
WHERE modified_at < TIMESTAMP '2025-06-07 05:00:00'
  AND file_path NOT IN (SELECT file_path FROM data_files)
