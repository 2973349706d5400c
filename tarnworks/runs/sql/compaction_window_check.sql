WITH runs AS (
    SELECT *, date_trunc('hour', started_at) + INTERVAL 57 MINUTE AS closes
    FROM run_metrics
    WHERE job_kind = 'hourly_compaction'
)
SELECT table_name, started_at::DATE AS run_day, count(*) AS runs,
       count(*) - count(ended_at) AS unfinished_runs,
       count(*) FILTER (ended_at > closes) AS overruns,
       coalesce(max(date_sub('second', closes, ended_at)) FILTER (ended_at > closes), 0)
           AS worst_overrun_seconds,
       last(run_id ORDER BY started_at, run_id) AS latest_run_id
FROM runs
GROUP BY ALL
