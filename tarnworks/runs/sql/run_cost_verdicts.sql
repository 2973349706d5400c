WITH variants AS (
    SELECT job_kind, table_name, setting, count(*) AS runs,
           avg(app_seconds / size_gb) AS seconds_per_gb, avg(dcu / size_gb) AS dcu_per_gb,
           avg(app_seconds * executors * 4 / size_gb) AS core_seconds_per_gb
    FROM run_metrics
    WHERE job_kind IN ('hourly_compaction', 'daily_compaction') AND setting IS NOT NULL
      AND size_gb > 0 AND executors > 0 AND app_seconds > 0 AND dcu > 0
      AND isfinite(size_gb) AND isfinite(app_seconds) AND isfinite(dcu)
    GROUP BY ALL
)
SELECT v.*, v.dcu_per_gb / b.dcu_per_gb AS cost_ratio,
       CASE WHEN v.setting = 'baseline' THEN 'baseline' WHEN cost_ratio IS NULL THEN 'no_baseline'
            WHEN cost_ratio <= 0.85 THEN 'better' WHEN cost_ratio >= 1.15 THEN 'worse'
            ELSE 'noise' END AS verdict
FROM variants v
LEFT JOIN variants b
    ON b.job_kind = v.job_kind AND b.table_name = v.table_name AND b.setting = 'baseline'
