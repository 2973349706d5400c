SELECT run_id, stage_no, count(*) AS tasks, avg(input_rows) AS avg_rows,
       stddev_pop(input_rows) AS stddev_rows, min(duration_ms) AS min_ms,
       max(duration_ms) AS max_ms, coalesce(max_ms > 3 * min_ms, false) AS skewed,
       sum(gc_ms) FILTER (duration_ms IS NOT NULL)
           / nullif(sum(duration_ms) FILTER (gc_ms IS NOT NULL), 0) AS gc_share
FROM (SELECT DISTINCT * FROM task_metrics WHERE NOT failed)
GROUP BY 1, 2
