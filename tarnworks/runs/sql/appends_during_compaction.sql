WITH runs AS (
    SELECT *, coalesce(started_at > (
        SELECT min(committed_at) FROM table_snapshots s WHERE s.table_name = r.table_name
    ), false) AS covered
    FROM run_metrics r
    WHERE job_kind IN ('hourly_compaction', 'daily_compaction') AND started_at < ended_at
)
SELECT r.run_id, r.table_name, r.job_kind, covered,
       if(covered, count(s.snapshot_id), NULL) AS appends,
       min(s.committed_at) FILTER (covered) AS first_append_at,
       max(s.committed_at) FILTER (covered) AS last_append_at
FROM runs r
LEFT JOIN (FROM table_snapshots WHERE operation = 'append') s
  ON s.table_name = r.table_name AND s.committed_at >= r.started_at AND s.committed_at < r.ended_at
GROUP BY 1, 2, 3, 4
