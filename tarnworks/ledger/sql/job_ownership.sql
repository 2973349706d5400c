SELECT CASE WHEN table_group IS NULL
              OR coalesce(status, '') NOT IN ('WAIT_SCHEDULING', 'IN_PROGRESS', 'FAILURE')
                THEN 'nobody'
            WHEN status = 'IN_PROGRESS' THEN 'running'
            WHEN status = 'WAIT_SCHEDULING' AND ts >= '20250609040000000' THEN 'append'
            WHEN ts < '20250608000000000' THEN 'manual'
            WHEN ts < '20250610000000000' THEN 'recovery'
            ELSE 'next_recovery' END AS owner,
       conn_id, table_name, count(*) AS jobs, min(ts) AS oldest_ts, max(ts) AS newest_ts
FROM job_history LEFT JOIN lake_tables USING (table_name)
WHERE status IS DISTINCT FROM 'SUCCESS'
GROUP BY ALL
