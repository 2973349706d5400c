SELECT table_name, max_concurrent, executors, count(*) AS runs,
       count(*) FILTER (spill_bytes > 0) AS spill_runs, avg(dcu / size_gb) AS dcu_per_gb,
       executors / avg(size_gb) AS coefficient,
       spill_runs = 0 AND row_number() OVER (PARTITION BY table_name, max_concurrent
                                             ORDER BY spill_runs > 0, dcu_per_gb, executors) = 1
           AS chosen
FROM run_metrics
WHERE job_kind = 'hourly_compaction' AND max_concurrent IS NOT NULL AND spill_bytes IS NOT NULL
  AND size_gb > 0 AND executors > 0 AND dcu > 0 AND isfinite(size_gb) AND isfinite(dcu)
GROUP BY 1, 2, 3
