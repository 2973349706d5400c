SELECT table_name, count(*) AS queries,
       count(*) FILTER (ts_from IS NOT NULL OR ts_until IS NOT NULL) / count(*) AS ts_share,
       count(par_a_in) / count(*) AS par_a_share, count(par_b) / count(*) AS par_b_share,
       count(sort_a) / count(*) AS sort_a_share, count(sort_b) / count(*) AS sort_b_share,
       count(sort_c) / count(*) AS sort_c_share,
       count(sort_a) FILTER (sort_c IS NULL) AS sort_a_only,
       count(sort_c) FILTER (sort_a IS NULL) AS sort_c_only,
       CASE WHEN sort_a_only >= 0.7 * queries THEN 'keep_sort'
            WHEN sort_c_only >= 0.3 * queries THEN 'consider_zorder' ELSE 'no_signal' END AS advice
FROM query_log
WHERE bench_case IS NULL
GROUP BY table_name
