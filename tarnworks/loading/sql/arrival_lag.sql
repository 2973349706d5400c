WITH lags AS (
    SELECT *, try_strptime(ts, '%Y%m%d%H%M%S%g') AS job_time, job_time::DATE AS job_day,
           (epoch_us(updated_at) - epoch_us(job_time)) / 1e6 AS lag
    FROM job_history
    WHERE status = 'SUCCESS' AND regexp_full_match(ts, '[0-9]{17}')
)
SELECT table_name, job_day, count(*) AS jobs, quantile_cont(lag, 0.5) AS p50_seconds,
       quantile_cont(lag, 0.95) AS p95_seconds, quantile_cont(lag, 0.99) AS p99_seconds,
       max(lag) AS max_seconds,
       count(*) FILTER (updated_at > job_day + INTERVAL 25 HOUR) AS after_cutoff
FROM lags
WHERE lag IS NOT NULL
GROUP BY ALL
