WITH due_files AS (
    SELECT unnest(json_extract_string(if(json_valid(param), param, NULL), '$.files[*].file_path'))
    FROM job_history
    WHERE status = 'SUCCESS' AND table_name = 'table_a'
), sides AS (
    SELECT *, 1 AS is_stored, 0 AS is_sent, 0 AS is_due FROM table_a
    UNION ALL
    SELECT * EXCLUDE (file_path, table_name, landed_at), 0, 1, if(file_path IN (FROM due_files), 1, 0)
    FROM landing_rows
    WHERE table_name = 'table_a' AND ts IS NOT NULL AND par_a IS NOT NULL AND par_b IS NOT NULL
), records AS (
    SELECT * EXCLUDE (is_stored, is_sent, is_due),
           sum(is_stored) AS held, sum(is_sent) AS sent, sum(is_due) AS due
    FROM sides
    GROUP BY ALL
)
SELECT floor(epoch(date_trunc('hour', ts)) / 3600)::INT AS ts_hour, par_a,
       sum(held)::BIGINT AS rows_before, sum(greatest(held - kept, 0))::BIGINT AS rows_removed,
       sum(greatest(kept - held, 0))::BIGINT AS rows_restored, sum(kept)::BIGINT AS row_count,
       coalesce(sum(kept * cnt_1), 0)::BIGINT AS cnt_1_sum
FROM (SELECT *, if(sent = 0, held, least(greatest(held, due), sent)) AS kept FROM records)
GROUP BY 1, 2
HAVING row_count > 0
