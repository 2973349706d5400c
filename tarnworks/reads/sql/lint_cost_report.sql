WITH findings AS (
    SELECT table_name,
           CASE WHEN ts_form = 'instant' THEN 'ts_equality'
                WHEN ts_from IS NULL AND ts_until IS NULL THEN 'all_days_scanned'
                WHEN par_a_in IS NULL THEN 'all_par_a_scanned'
                WHEN par_a_func IS NOT NULL THEN 'function_on_par_a'
                WHEN sort_a IS NULL THEN 'no_file_skipping'
                WHEN sort_c IS NULL THEN 'weak_file_skipping'
                ELSE 'ok' END AS finding,
           count(*) AS queries, sum(physical_bytes)::BIGINT AS physical_bytes,
           avg(elapsed_ms) AS avg_elapsed_ms
    FROM query_log
    WHERE bench_case IS NULL AND query_log.physical_bytes IS NOT NULL
    GROUP BY ALL
)
SELECT f.*,
       f.physical_bytes / nullif(sum(f.physical_bytes) OVER (PARTITION BY f.table_name), 0)
           AS bytes_share,
       (f.physical_bytes / f.queries) / nullif(ok.physical_bytes / ok.queries, 0)
           AS bytes_ratio_to_ok
FROM findings f LEFT JOIN findings ok ON ok.table_name = f.table_name AND ok.finding = 'ok'
