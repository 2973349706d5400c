SELECT *, floor(epoch(date_trunc('hour', ts)) / 3600)::INT AS ts_hour
FROM table_a
