WITH RECURSIVE jobs AS (
    SELECT *,
           CASE WHEN json_valid(param) THEN
               CASE WHEN json_type(param, '$.files') = 'ARRAY'
                    THEN json_extract(param, '$.files[*]') END
           END AS entries
    FROM job_history
), backlog AS (
    SELECT conn_id, k_1, k_2, k_3, ts, table_name,
           CASE WHEN EXISTS (SELECT 1 FROM table_snapshots s
                             WHERE s.table_name = j.table_name AND j.stat_desc <> ''
                               AND s.summary['batch_id'] = j.stat_desc) THEN 'corrected'
                WHEN entries IS NULL THEN 'failed'
                ELSE 'loaded' END AS action
    FROM jobs j
    WHERE ts >= '20250608000000000'
      AND (status = 'FAILURE' AND ts < '20250610000000000'
           OR status = 'WAIT_SCHEDULING' AND ts < '20250609040000000')
      AND table_name IN (SELECT table_name FROM lake_tables)
), loops AS (
    SELECT 0 AS loop_no, table_name, conn_id, action,
           row_number() OVER (PARTITION BY table_name, conn_id ORDER BY ts, k_1, k_2, k_3) AS place
    FROM backlog
    UNION ALL
    SELECT loop_no + 1, table_name, conn_id, action,
           row_number() OVER (PARTITION BY table_name, conn_id ORDER BY place)
    FROM (
        SELECT *, bool_or(wants_more) OVER () AS goes_on
        FROM (
            SELECT *, bool_or(place = 1000) OVER own
                      AND bool_or(place <= 1000 AND action = 'loaded') OVER own AS wants_more
            FROM loops
            WINDOW own AS (PARTITION BY table_name)
        )
    )
    WHERE goes_on AND loop_no < 10 AND (place > 1000 OR action = 'failed')
)
SELECT loop_no, table_name,
       count(*) FILTER (place <= 1000 AND action = 'corrected') AS corrected,
       count(*) FILTER (place <= 1000 AND action = 'failed') AS failed,
       count(*) FILTER (place <= 1000 AND action = 'loaded') AS loaded,
       max(place) >= 1000 AS has_more,
       count(*) FILTER (place > 1000 OR action = 'failed') AS remaining
FROM loops
GROUP BY ALL
