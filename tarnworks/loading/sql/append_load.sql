WITH jobs AS (
    SELECT *,
           CASE WHEN json_valid(param) THEN
               CASE WHEN json_type(param, '$.files') = 'ARRAY'
                    THEN json_extract(param, '$.files[*]') END
           END AS entries
    FROM job_history
), taken AS (
    SELECT *, if(entries IS NULL, 'failed', 'loaded') AS action,
           row_number() OVER (PARTITION BY table_name, entries IS NULL
                              ORDER BY ts, conn_id, k_1, k_2, k_3) AS place
    FROM jobs
    WHERE status = 'WAIT_SCHEDULING' AND ts >= '20250609040000000'
      AND table_name IN (SELECT table_name FROM lake_tables)
), listed AS (
    SELECT conn_id, k_1, k_2, k_3, ts,
           unnest(list_distinct([e ->> '$.file_path' FOR e IN entries])) AS file_path
    FROM taken
    WHERE action = 'loaded'
), files AS (
    SELECT file_path, count(*) AS all_rows,
           count(*) FILTER (ts IS NOT NULL AND par_a IS NOT NULL AND par_b IS NOT NULL) AS complete
    FROM landing_rows
    GROUP BY ALL
), counts AS (
    SELECT conn_id, k_1, k_2, k_3, ts, sum(complete) AS loaded, sum(all_rows - complete) AS rejected
    FROM listed JOIN files USING (file_path)
    GROUP BY ALL
)
SELECT conn_id, k_1, k_2, k_3, ts, table_name,
       if(action = 'failed', 'FAILURE', 'SUCCESS') AS status,
       coalesce(loaded, 0)::BIGINT AS rows_loaded, coalesce(rejected, 0)::BIGINT AS rows_rejected,
       if(action = 'failed', stat_desc,
          printf('append_202506100400_%04d_%s', (place + 1999) // 2000, table_name)) AS stat_desc
FROM taken LEFT JOIN counts USING (conn_id, k_1, k_2, k_3, ts)
