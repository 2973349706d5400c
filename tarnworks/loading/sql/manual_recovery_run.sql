WITH jobs AS (
    SELECT *,
           CASE WHEN json_valid(param) THEN
               CASE WHEN json_type(param, '$.files') = 'ARRAY'
                    THEN json_extract(param, '$.files[*]') END
           END AS entries
    FROM job_history
), taken AS (
    SELECT *,
           CASE WHEN EXISTS (SELECT 1 FROM table_snapshots s
                             WHERE s.table_name = j.table_name AND j.stat_desc <> ''
                               AND s.summary['batch_id'] = j.stat_desc) THEN 'corrected'
                WHEN entries IS NULL THEN 'failed'
                ELSE 'loaded' END AS action
    FROM jobs j
    WHERE table_name IN ('table_a', 'table_b', 'table_e')
      AND status IN ('FAILURE', 'WAIT_SCHEDULING')
      AND ts >= '20250603000000000' AND ts < '20250608000000000'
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
SELECT conn_id, k_1, k_2, k_3, ts, table_name, action, coalesce(loaded, 0)::BIGINT AS rows_loaded,
       coalesce(action = 'loaded' AND stat_desc <> '' AND ts < '20250607040000000', false)
           AS unverified
FROM taken LEFT JOIN counts USING (conn_id, k_1, k_2, k_3, ts)
