WITH records AS (
    SELECT *, ts::DATE AS ts_day, count(*) OVER (PARTITION BY ts::DATE) AS day_rows FROM table_a
)
SELECT ts_day, par_a, count(*) AS row_count, count(*) / max(day_rows) AS row_share,
       count(DISTINCT par_b) AS par_b_values, count(DISTINCT sort_a) AS sort_a_values,
       count(DISTINCT sort_b) AS sort_b_values, count(DISTINCT sort_c) AS sort_c_values
FROM records
GROUP BY GROUPING SETS ((ts_day, par_a), (ts_day))
