SELECT job_kind, count(*) AS runs, max(taken) AS max_seconds,
       list(taken ORDER BY taken)[(50 * runs + 99) // 100] AS p50_seconds,
       list(taken ORDER BY taken)[(99 * runs + 99) // 100] AS p99_seconds,
       ceil(p99_seconds / 300)::BIGINT * 5 AS slot_minutes
FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS taken FROM run_metrics)
WHERE taken > 0
GROUP BY job_kind
