WITH listed AS (
    SELECT unnest(list_distinct(
               json_extract_string(if(json_valid(param), param, NULL), '$.files[*].file_path')
           )) AS file_path
    FROM job_history
    WHERE status = 'WAIT_SCHEDULING' AND ts >= '20250609040000000' AND table_name = 'table_a'
), records AS (
    SELECT ts, par_a, par_b, cnt_1, false AS appended,
           ts >= TIMESTAMP '2025-06-01' AND ts < TIMESTAMP '2025-06-10' AS moved
    FROM table_a
    UNION ALL
    SELECT ts, par_a, par_b, cnt_1, true, false
    FROM listed JOIN landing_rows USING (file_path)
    WHERE ts IS NOT NULL AND par_a IS NOT NULL AND par_b IS NOT NULL
)
SELECT if(appended OR moved, 'new', 'old') AS layout,
       floor(epoch(date_trunc(if(appended OR moved, 'hour', 'day'), ts)) / 3600)::INT AS ts_hour,
       par_a, if(appended OR moved, NULL, par_b) AS par_b, count(*) AS row_count,
       count(*) FILTER (appended) AS appended_rows, count(*) FILTER (moved) AS moved_rows,
       coalesce(sum(cnt_1), 0)::BIGINT AS cnt_1_sum
FROM records
GROUP BY 1, 2, 3, 4
