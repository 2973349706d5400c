WITH jobs AS (
    SELECT *,
           CASE WHEN json_valid(param) THEN
               CASE WHEN json_type(param, '$.files') = 'ARRAY'
                    THEN json_extract(param, '$.files[*]') END
           END AS entries
    FROM job_history
), sized AS (
    SELECT *,
           list_sum([try_cast(e ->> '$.size' AS BIGINT) FOR e IN entries
                     IF json_type(e, '$.size') IN ('BIGINT', 'UBIGINT')]) AS bytes
    FROM jobs
    WHERE status IN ('WAIT_SCHEDULING', 'FAILURE')
      AND ts >= '20250603000000000' AND ts < '20250608000000000'
)
SELECT conn_id, ts[:8] AS job_day, table_name, status, count(*) AS jobs,
       count(*) FILTER (entries IS NULL) AS unreadable_jobs,
       coalesce(sum(len(entries)), 0)::BIGINT AS files,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM sized
GROUP BY ALL
