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
                ELSE 'loaded' END AS action,
           row_number() OVER (PARTITION BY table_name, conn_id ORDER BY ts, k_1, k_2, k_3) AS place
    FROM jobs j
    WHERE ts >= '20250608000000000'
      AND (status = 'FAILURE' AND ts < '20250610000000000'
           OR status = 'WAIT_SCHEDULING' AND ts < '20250609040000000')
      AND table_name IN (SELECT table_name FROM lake_tables)
)
SELECT table_name, bool_or(place = 1000) AS has_more,
       count(*) FILTER (action = 'corrected') AS to_done,
       count(*) FILTER (action = 'failed') AS unreadable,
       count(*) FILTER (action = 'loaded') AS to_load,
       coalesce(sum(len(entries)) FILTER (action = 'loaded'), 0)::BIGINT AS files,
       if(files > 0, min(ts) FILTER (action = 'loaded'), NULL) AS ts_min,
       if(files > 0, max(ts) FILTER (action = 'loaded'), NULL) AS ts_max,
       if(files > 0, 'recovery_20250610_' || table_name, NULL) AS batch_id
FROM taken
WHERE place <= 1000
GROUP BY table_name
