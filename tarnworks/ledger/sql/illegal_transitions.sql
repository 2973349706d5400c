SELECT update_id, conn_id, k_1, k_2, k_3, ts,
       lag(status, 1, 'WAIT_SCHEDULING') OVER (PARTITION BY conn_id, k_1, k_2, k_3, ts
                                               ORDER BY issued_at, update_id) AS from_status,
       status AS to_status, issued_at
FROM (SELECT DISTINCT * FROM status_updates)
QUALIFY NOT (
    from_status IN ('WAIT_SCHEDULING', 'FAILURE') AND status IN ('IN_PROGRESS', 'SUCCESS')
    OR from_status = 'IN_PROGRESS' AND status IN ('SUCCESS', 'FAILURE', 'WAIT_SCHEDULING'))
