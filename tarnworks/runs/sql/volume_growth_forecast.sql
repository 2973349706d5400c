WITH runs AS (
    SELECT *, (epoch_us(started_at) - epoch_us(TIMESTAMP '2025-06-10 04:00:00')) / 86400e6 AS x
    FROM run_metrics
    WHERE job_kind = 'hourly_compaction' AND size_gb > 0 AND isfinite(size_gb)
)
SELECT table_name, count(*) AS runs, regr_slope(size_gb, x) AS gb_per_day,
       regr_intercept(size_gb, x) AS current_gb,
       CASE WHEN current_gb >= 55 THEN 0
            WHEN gb_per_day > 0.000001 THEN (55 - current_gb) / gb_per_day END AS days_to_55,
       CASE WHEN current_gb >= 100 THEN 0
            WHEN gb_per_day > 0.000001 THEN (100 - current_gb) / gb_per_day END AS days_to_100
FROM runs
GROUP BY table_name
HAVING count(DISTINCT started_at) >= 2
