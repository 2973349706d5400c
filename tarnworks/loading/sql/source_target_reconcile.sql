WITH source AS (
    SELECT date_trunc('hour', ts) AS hour_start, par_a, count(*) AS n
    FROM landing_rows
    WHERE table_name = 'table_a' AND ts IS NOT NULL AND par_a IS NOT NULL AND par_b IS NOT NULL
    GROUP BY ALL
), target AS (
    SELECT date_trunc('hour', ts) AS hour_start, par_a, count(*) AS n FROM table_a GROUP BY ALL
)
SELECT hour_start, par_a, coalesce(source.n, 0) AS source_rows,
       coalesce(target.n, 0) AS target_rows, target_rows - source_rows AS difference,
       CASE WHEN difference < 0 THEN 'missing' WHEN difference > 0 THEN 'surplus' ELSE 'equal' END
           AS verdict
FROM source FULL JOIN target USING (hour_start, par_a)
WHERE hour_start >= TIMESTAMP '2025-06-02'
