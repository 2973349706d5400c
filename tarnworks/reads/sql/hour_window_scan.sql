SELECT date_trunc('hour', ts) AS hour_start, ts, par_a, sort_a, sort_c, val_1
FROM table_a
WHERE hour_start BETWEEN '2025-05-30 20:00:00' AND '2025-05-31 12:00:00'
   OR hour_start IN ('2025-05-31 10:00:00', '2025-05-31 14:00:00', '2025-06-03 18:00:00')
