SELECT ts::DATE AS ts_day, par_a, par_b[:3] AS prefix, count(*) AS row_count,
       count(DISTINCT par_b) AS par_b_values, coalesce(sum(cnt_1), 0)::BIGINT AS cnt_1_sum
FROM table_a
GROUP BY ALL
