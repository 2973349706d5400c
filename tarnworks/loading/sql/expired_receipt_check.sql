WITH jobs AS (
    SELECT *,
           CASE WHEN json_valid(param) THEN
               CASE WHEN json_type(param, '$.files') = 'ARRAY'
                    THEN json_extract(param, '$.files[*]') END
           END AS entries
    FROM job_history
), taken AS (
    SELECT *
    FROM jobs
    WHERE status IN ('FAILURE', 'WAIT_SCHEDULING') AND table_name = 'table_a'
      AND ts < '20250607040000000'
), listed AS (
    SELECT conn_id, k_1, k_2, k_3, ts,
           unnest(list_distinct([e ->> '$.file_path' FOR e IN entries])) AS file_path
    FROM taken
), source AS (
    SELECT file_path, EXISTS (
        SELECT 1 FROM table_a t
        WHERE t.ts = l.ts AND t.par_a = l.par_a AND t.par_b = l.par_b
          AND t.sort_a IS NOT DISTINCT FROM l.sort_a AND t.sort_b IS NOT DISTINCT FROM l.sort_b
          AND t.sort_c IS NOT DISTINCT FROM l.sort_c AND t.id_1 IS NOT DISTINCT FROM l.id_1
    ) AS found
    FROM landing_rows l
    WHERE ts IS NOT NULL AND par_a IS NOT NULL AND par_b IS NOT NULL
)
SELECT conn_id, k_1, k_2, k_3, ts, count(found) AS source_rows,
       count(*) FILTER (found) AS found_rows,
       CASE WHEN source_rows = 0 THEN 'NO_SOURCE' WHEN found_rows = source_rows THEN 'LOADED'
            WHEN found_rows = 0 THEN 'NOT_LOADED' ELSE 'PARTIAL' END AS verdict
FROM taken
LEFT JOIN listed USING (conn_id, k_1, k_2, k_3, ts)
LEFT JOIN source USING (file_path)
GROUP BY conn_id, k_1, k_2, k_3, ts
