WITH jobs AS (
    SELECT *,
           CASE WHEN json_valid(param) THEN
               CASE WHEN json_type(param, '$.files') = 'ARRAY'
                    THEN json_extract(param, '$.files[*]') END
           END AS entries
    FROM job_history
), taken AS (
    SELECT *, try_strptime(ts[:10], '%Y%m%d%H') AS hour_start,
           CASE WHEN EXISTS (SELECT 1 FROM table_snapshots s
                             WHERE s.table_name = j.table_name AND j.stat_desc <> ''
                               AND s.summary['batch_id'] = j.stat_desc) THEN 'corrected'
                WHEN entries IS NULL THEN 'failed'
                ELSE 'loaded' END AS action
    FROM jobs j
    WHERE regexp_matches(ts, '^[0-9]{10}') AND ts >= '20250608000000000'
      AND (status = 'FAILURE' AND ts < '20250610000000000'
           OR status = 'WAIT_SCHEDULING' AND ts < '20250609040000000')
), spans AS (
    SELECT table_name, table_group, min(hour_start) AS earliest, max(hour_start) AS latest
    FROM taken JOIN lake_tables USING (table_name)
    WHERE action = 'loaded' AND hour_start IS NOT NULL
    GROUP BY ALL
), dates AS (
    SELECT table_name,
           unnest(generate_series(earliest::DATE, latest::DATE, INTERVAL 1 DAY))::DATE AS target_dt
    FROM spans
    WHERE table_group = 'daily'
)
SELECT 'reprocess_20250610_d' || target_dt AS run_name, target_dt, NULL::VARCHAR AS start_time,
       NULL::VARCHAR AS end_time, list(table_name ORDER BY table_name) AS table_names
FROM dates
GROUP BY target_dt
UNION ALL
SELECT 'reprocess_20250610_h', NULL, strftime(min(earliest), '%Y-%m-%dT%H:00:00+09:00'),
       strftime(max(latest) + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00:00+09:00'),
       list(table_name ORDER BY table_name)
FROM spans
WHERE table_group = 'hourly'
HAVING count(*) > 0
