SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, count(*) AS row_count,
       count(*) FILTER (ts = date_trunc(grain, ts)) AS equality_rows,
       count(*) FILTER (ts <= date_trunc(grain, ts) + to_seconds(last_second)) AS between_rows,
       row_count - between_rows AS lost_rows
FROM table_a, (VALUES ('day', 86399), ('hour', 3599)) grains(grain, last_second)
GROUP BY 1, 2
