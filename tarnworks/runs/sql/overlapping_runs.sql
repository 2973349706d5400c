WITH runs AS (SELECT * FROM run_metrics WHERE job_kind <> 'append' AND ended_at > started_at)
SELECT a.run_id, table_name, a.job_kind, count(*) AS overlap_count,
       count(*) FILTER (b.job_kind IN ('hourly_compaction', 'daily_compaction'))
           AS compaction_overlaps
FROM runs a JOIN runs b USING (table_name)
WHERE a.run_id <> b.run_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
