SELECT conn_id, k_1, k_2, k_3, ts,
       count(DISTINCT update_id) FILTER (status = 'FAILURE') AS failures,
       min(issued_at) FILTER (status = 'FAILURE') AS first_failed_at,
       max(issued_at) FILTER (status = 'FAILURE') AS last_failed_at,
       max(issued_at) FILTER (status = 'SUCCESS') AS succeeded_at
FROM status_updates
GROUP BY ALL
HAVING failures >= 2
