WITH taken AS (
    SELECT *, count(DISTINCT output_rows) OVER (PARTITION BY bench_case) <= 1 AS same_output
    FROM query_log
    WHERE bench_case IS NOT NULL AND layout IS NOT NULL AND elapsed_ms IS NOT NULL
)
SELECT bench_case, layout, count(*) AS repetitions, avg(elapsed_ms) AS avg_elapsed_ms,
       avg(physical_rows) AS avg_physical_rows,
       rank() OVER (PARTITION BY bench_case ORDER BY avg_elapsed_ms)::INT AS speed_rank,
       avg_elapsed_ms / nullif(min(avg_elapsed_ms) OVER (PARTITION BY bench_case), 0)
           AS ratio_to_best,
       same_output
FROM taken
GROUP BY bench_case, layout, same_output
