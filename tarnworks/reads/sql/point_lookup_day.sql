SELECT *
FROM table_a
WHERE ts::DATE = '2025-05-31' AND par_a = 'NORD' AND par_b = 'MRA10'
  AND sort_a = 'KAM4T7Q' AND sort_b = 'BKA2R6D' AND sort_c = 'KAH8W301'
