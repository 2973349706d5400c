WITH taken AS (
    SELECT *
    FROM job_history
    WHERE status = 'WAIT_SCHEDULING' AND ts >= '20250609040000000'
      AND table_name IN (SELECT table_name FROM lake_tables)
    QUALIFY row_number() OVER (PARTITION BY table_name, conn_id ORDER BY ts, k_1, k_2, k_3) <= 200
)
SELECT conn_id, k_1, k_2, k_3, ts, table_name, 'append_202506100400_' || table_name AS batch_id,
       row_number() OVER (PARTITION BY table_name ORDER BY ts, conn_id, k_1, k_2, k_3)::INT
           AS load_order
FROM taken
