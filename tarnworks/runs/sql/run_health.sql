SELECT run_id, spill_bytes > 0 AS spilled, input_bytes / nullif(output_bytes, 0) AS read_ratio,
       shuffle_bytes / nullif(output_bytes, 0) AS shuffle_ratio,
       if(isfinite(app_seconds),
          (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 - app_seconds, NULL) AS startup_seconds,
       (SELECT count(DISTINCT task_id) FILTER (failed) / nullif(count(DISTINCT task_id), 0)
        FROM task_metrics WHERE run_id = r.run_id) AS task_error_rate,
       CASE WHEN spilled IS NULL OR isfinite(memory_pct) IS NOT TRUE THEN NULL
            WHEN spilled AND memory_pct >= 90 THEN 'grow'
            WHEN NOT spilled AND memory_pct <= 60 THEN 'shrink' ELSE 'keep' END AS memory_advice,
       CASE WHEN isfinite(idle_pct) IS NOT TRUE THEN NULL WHEN idle_pct <= 20 THEN 'none'
            WHEN len(file_groups) > max_concurrent THEN 'concurrency_limit'
            ELSE 'too_many_executors' END AS idle_cause
FROM run_metrics r
WHERE job_kind IN ('hourly_compaction', 'daily_compaction')
