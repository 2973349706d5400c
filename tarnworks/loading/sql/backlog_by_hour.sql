WITH jobs AS (
    SELECT table_name, conn_id, status,
           if(regexp_full_match(ts, '[0-9]{17}'), try_strptime(ts, '%Y%m%d%H%M%S%g'), NULL) AS job_time,
           date_trunc('hour', job_time) AS arrived_in,
           if(status = 'SUCCESS', date_trunc('hour', greatest(job_time, updated_at)), NULL)
               AS loaded_in
    FROM job_history SEMI JOIN lake_tables USING (table_name)
), dated AS (
    FROM jobs WHERE job_time IS NOT NULL
), hours AS (
    SELECT table_name, conn_id, arrived_in AS hour_start FROM dated
    UNION
    SELECT table_name, conn_id, loaded_in FROM dated WHERE loaded_in IS NOT NULL
    UNION
    SELECT table_name, conn_id,
           unnest(generate_series(min(arrived_in), TIMESTAMP '2025-06-10 04:00:00', INTERVAL 1 HOUR))
    FROM dated
    GROUP BY 1, 2
)
SELECT table_name, conn_id, hour_start,
       count(*) FILTER (arrived_in = hour_start) AS arrived,
       count(*) FILTER (loaded_in = hour_start) AS loaded,
       count(*) FILTER (arrived_in <= hour_start AND (loaded_in IS NULL OR loaded_in > hour_start))
           AS backlog,
       arrived / 2400 AS capacity_share
FROM hours JOIN dated USING (table_name, conn_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT table_name, conn_id, NULL, count(*), count(*) FILTER (status = 'SUCCESS'),
       count(*) FILTER (status IS DISTINCT FROM 'SUCCESS'), NULL
FROM jobs
WHERE job_time IS NULL
GROUP BY 1, 2
