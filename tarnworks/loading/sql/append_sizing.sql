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
    WHERE table_name IS NOT NULL AND stat_desc <> ''
)
SELECT table_name, stat_desc AS batch_id, count(*) AS jobs,
       coalesce(sum(len(entries)), 0)::BIGINT AS files,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       ceil(total_bytes / 134217728)::BIGINT AS read_tasks,
       greatest(ceil(read_tasks * 1.5 / 4), 1)::BIGINT AS executors
FROM sized
GROUP BY 1, 2
