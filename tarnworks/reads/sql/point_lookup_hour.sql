SELECT ts, par_a, sort_a, val_1
FROM table_a
WHERE date_trunc('hour', ts) = '2025-05-31 10:00:00' AND par_a IN ('NORD', 'OST')
  AND sort_a = 'KAM4T7Q' AND sort_c IN ('KAH8W301', 'KAH8W302', 'KAH8W303')
