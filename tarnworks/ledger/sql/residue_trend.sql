WITH days AS (
    SELECT t.table_name, day::DATE AS job_day, count(ts) AS jobs,
           count(*) FILTER (status IN ('WAIT_SCHEDULING', 'FAILURE')) AS residue
    FROM lake_tables t
    CROSS JOIN generate_series(DATE '2025-06-03', DATE '2025-06-07', INTERVAL 1 DAY) calendar(day)
    LEFT JOIN job_history j ON j.table_name = t.table_name AND ts[:8] = strftime(day, '%Y%m%d')
    GROUP BY ALL
), changes AS (
    SELECT *,
           residue - lag(residue) OVER (PARTITION BY table_name ORDER BY job_day) AS residue_change
    FROM days
)
SELECT *, (SELECT c.job_day - max(job_day) FROM changes
           WHERE table_name = c.table_name AND job_day <= c.job_day
             AND coalesce(residue_change, 0) <= 0)::INT AS rising_days
FROM changes c
