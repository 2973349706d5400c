WITH applied AS (
    SELECT conn_id, k_1, k_2, k_3, ts, count(*) AS updates, max(issued_at) AS issued_at,
           last(u.status ORDER BY issued_at, update_id) AS new_status,
           last(batch_id ORDER BY issued_at, update_id) FILTER (batch_id IS NOT NULL) AS receipt
    FROM (SELECT DISTINCT * FROM status_updates) u
    JOIN job_history USING (conn_id, k_1, k_2, k_3, ts)
    WHERE updated_at IS NULL OR issued_at > updated_at
    GROUP BY ALL
)
SELECT conn_id, k_1, k_2, k_3, ts, table_name, coalesce(new_status, status) AS status,
       coalesce(receipt, stat_desc) AS stat_desc, coalesce(issued_at, updated_at) AS updated_at,
       coalesce(updates, 0) AS updates_applied
FROM job_history LEFT JOIN applied USING (conn_id, k_1, k_2, k_3, ts)
