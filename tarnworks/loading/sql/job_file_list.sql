WITH jobs AS (
    SELECT *,
           CASE WHEN json_valid(param) THEN
               CASE WHEN json_type(param, '$.files') = 'ARRAY'
                    THEN json_extract(param, '$.files[*]') END
           END AS entries
    FROM job_history
), listed AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no FROM jobs
)
SELECT conn_id, k_1, k_2, k_3, ts, entry_no, table_name,
       if(json_type(entry, '$.file_path') = 'VARCHAR', entry ->> '$.file_path', NULL) AS file_path,
       if(json_type(entry, '$.size') IN ('BIGINT', 'UBIGINT'),
          try_cast(entry ->> '$.size' AS BIGINT), NULL) AS size_bytes,
       row_number() OVER (PARTITION BY table_name ORDER BY ts, conn_id, k_1, k_2, k_3, entry_no)
           AS load_order
FROM listed
