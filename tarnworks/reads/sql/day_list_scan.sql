SELECT ts::DATE AS ts_day, ts, par_a, sort_a, sort_c, val_1
FROM table_a
WHERE (ts_day BETWEEN '2025-05-30' AND '2025-06-01' OR ts_day IN ('2025-06-04', '2025-06-07'))
  AND par_a IN ('OST', 'SUD', 'VEST')
