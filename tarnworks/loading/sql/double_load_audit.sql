WITH stored AS (
    SELECT *, count(*) AS stored, 0 AS sent FROM table_a GROUP BY ALL
), sent AS (
    SELECT * EXCLUDE (file_path, table_name, landed_at), 0 AS stored, count(*) AS sent
    FROM landing_rows
    WHERE table_name = 'table_a'
    GROUP BY ALL
), records AS (
    SELECT * EXCLUDE (stored, sent), sum(stored) AS copies, sum(sent) AS deliveries
    FROM (FROM stored UNION ALL BY NAME FROM sent)
    GROUP BY ALL
)
SELECT date_trunc('hour', ts) AS hour_start, par_a, count(*) AS repeated_records,
       sum(copies - 1)::BIGINT AS extra_rows,
       sum(least(copies, deliveries) - 1) FILTER (deliveries > 0)::BIGINT AS resent_rows,
       sum(greatest(copies - deliveries, 0)) FILTER (deliveries > 0)::BIGINT AS doubled_rows
FROM records
WHERE copies > 1
GROUP BY ALL
