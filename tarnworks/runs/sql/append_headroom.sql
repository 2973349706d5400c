WITH loads AS (
    SELECT pow(2, ceil(log2(greatest(size_gb, 1))))::BIGINT AS up_to_gb,
           least(floor(2 * executors::DOUBLE * 4 / ceil(size_gb * 8)) / 2, 4) AS cores_per_task,
           app_seconds, executors, size_gb
    FROM run_metrics
    WHERE job_kind IN ('append', 'recovery') AND executors > 0
      AND size_gb > 0 AND isfinite(size_gb) AND app_seconds > 0 AND isfinite(app_seconds)
), centred AS (
    SELECT *, ln(size_gb) - avg(ln(size_gb)) OVER (PARTITION BY up_to_gb) AS excess,
           ln(size_gb) - avg(ln(size_gb)) OVER (PARTITION BY up_to_gb, cores_per_task) AS deviation
    FROM loads
), slopes AS (
    SELECT up_to_gb,
           if(sum(deviation ** 2) > 1e-9, sum(deviation * ln(app_seconds)) / sum(deviation ** 2), NULL) AS slope
    FROM centred
    GROUP BY ALL
), steps AS (
    SELECT up_to_gb, cores_per_task, count(*) AS runs, avg(app_seconds) AS avg_seconds,
           avg(executors::DOUBLE * 4 * app_seconds) AS avg_core_seconds,
           exp(avg(ln(app_seconds)) - if(abs(avg(excess)) < 1e-9, 0, avg(excess * slope)))
               AS adjusted_seconds
    FROM centred JOIN slopes USING (up_to_gb)
    GROUP BY 1, 2
), compared AS (
    SELECT *, if(runs >= 5, adjusted_seconds, NULL)
              / min(adjusted_seconds) FILTER (runs >= 5) OVER (PARTITION BY up_to_gb) AS slowdown
    FROM steps
)
SELECT *, coalesce(
    cores_per_task = min(cores_per_task) FILTER (slowdown < 1.15) OVER band
    AND max(cores_per_task) FILTER (slowdown IS NOT NULL) OVER band
        >= greatest(1.5 * cores_per_task, cores_per_task + 0.5),
    false
) AS chosen
FROM compared
WINDOW band AS (PARTITION BY up_to_gb)
