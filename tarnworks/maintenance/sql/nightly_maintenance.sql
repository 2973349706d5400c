SELECT table_name,
    (SELECT count(*) FROM data_files
     WHERE table_name = t.table_name AND t.table_group = 'daily'
       AND removed_snapshot_id IS NULL AND ts_hour BETWEEN 485952 AND 485975) AS compaction_files,
    (SELECT least(count(*) FILTER (committed_at < TIMESTAMP '2025-06-07 03:00:00'),
                  greatest(count(*) - 1, 0))
     FROM table_snapshots WHERE table_name = t.table_name) AS expired_snapshots,
    (SELECT count(*) FROM job_history
     WHERE table_name = t.table_name AND ts >= '20250608000000000'
      AND (status = 'FAILURE' AND ts < '20250610000000000'
           OR status = 'WAIT_SCHEDULING' AND ts < '20250609040000000')) AS recovery_jobs,
    (SELECT count(DISTINCT file_path) FROM storage_listing
     WHERE table_name = t.table_name AND modified_at < TIMESTAMP '2025-06-07 05:00:00'
       AND file_path NOT IN (SELECT file_path FROM data_files)) AS orphan_files
FROM lake_tables t
