WITH records AS (
    SELECT ts::DATE AS ts_day, par_a, sort_a, val_arr_2,
           [x FOR x IN val_arr_3 IF isfinite(x)] AS finite,
           [x FOR x, i IN val_arr_3 IF isfinite(x) AND yn_arr[i] = 'Y'] AS flagged
    FROM table_a
)
SELECT ts_day, par_a, sort_a, count(*) AS row_count,
       coalesce(sum(len(finite)), 0)::BIGINT AS readings,
       min(list_min(finite)) AS min_reading, max(list_max(finite)) AS max_reading,
       sum(list_sum(finite)) / nullif(readings, 0) AS avg_reading,
       coalesce(sum(len(flagged)), 0)::BIGINT AS flagged_readings,
       sum(list_sum(flagged)) / nullif(flagged_readings, 0) AS avg_flagged,
       coalesce(sum(list_sum(val_arr_2)), 0)::BIGINT AS arr_2_sum
FROM records
GROUP BY 1, 2, 3
