SELECT ts::DATE AS ts_day, par_a, par_b, count(*) AS row_count,
       count(DISTINCT sort_a) AS sort_a_values, coalesce(sum(cnt_1), 0)::BIGINT AS cnt_1_sum
FROM table_a
WHERE par_b LIKE 'MRA%' OR par_b IN ('ETB25', 'JPD10')
GROUP BY ALL
