WITH entries AS (
    SELECT unnest(json_extract(param, '$.files[*]')) AS entry
    FROM job_history
    WHERE CASE WHEN json_valid(param) THEN json_type(param, '$.files') = 'ARRAY' END
), listed AS (
    SELECT entry ->> '$.file_path' AS file_path
    FROM entries
    WHERE json_type(entry, '$.file_path') = 'VARCHAR'
)
SELECT file_path, table_name, count(*) AS row_count,
       count(*) FILTER (ts IS NOT NULL AND par_a IS NOT NULL AND par_b IS NOT NULL)
           AS loadable_rows,
       min(landed_at) AS landed_at
FROM landing_rows ANTI JOIN listed USING (file_path)
GROUP BY ALL
