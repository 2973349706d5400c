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
    WHERE table_name = 'table_a' AND ts >= '20250608000000000'
      AND (status = 'FAILURE' AND ts < '20250610000000000'
           OR status = 'WAIT_SCHEDULING' AND ts < '20250609040000000')
), listed AS (
    SELECT unnest(list_distinct([e ->> '$.file_path' FOR e IN entries])) AS file_path
    FROM taken
    WHERE action = 'loaded'
), hours AS (
    SELECT try_strptime(ts[:10], '%Y%m%d%H') AS hour_start
    FROM taken
    WHERE action = 'loaded' AND regexp_matches(ts, '^[0-9]{10}')
), records AS (
    SELECT ts, par_a, false AS added FROM table_a
    UNION ALL
    SELECT ts, par_a, true
    FROM listed JOIN landing_rows USING (file_path)
    WHERE ts IS NOT NULL AND par_a IS NOT NULL AND par_b IS NOT NULL
)
SELECT floor(epoch(date_trunc('hour', ts)) / 3600)::INT AS ts_hour, par_a,
       count(*) AS row_count, count(*) FILTER (added) AS added_rows,
       coalesce(date_trunc('hour', min(ts)) BETWEEN (SELECT min(hour_start) FROM hours)
                                                AND (SELECT max(hour_start) FROM hours), false)
           AS compacted
FROM records
GROUP BY 1, 2
