WITH keys(c, column_name) AS (
    VALUES (1, 'par_a'), (2, 'par_b'), (3, 'sort_a'), (4, 'sort_b'), (5, 'sort_c'), (6, 'id_1')
), cells AS (
    SELECT c, ts::DATE AS ts_day, par_a, [par_a, par_b, sort_a, sort_b, sort_c, id_1][c] AS value
    FROM table_a, keys
    WHERE value IS NOT NULL
), by_value AS (
    SELECT c, count(*) AS n, max(copies) AS top
    FROM (SELECT c, value, count(*) AS copies FROM cells GROUP BY ALL)
    GROUP BY c
), by_day AS (
    SELECT c, max(pairs) AS peak
    FROM (SELECT c, ts_day, count(DISTINCT (par_a, value)) AS pairs FROM cells GROUP BY ALL)
    GROUP BY c
)
SELECT column_name, coalesce(n, 0) AS distinct_values, coalesce(peak, 0) AS peak_daily_partitions,
       coalesce(top, 0) AS top_value_rows,
       CASE WHEN distinct_values <= 10 THEN 'identity'
            WHEN distinct_values < 1000 THEN 'identity_or_bucket'
            ELSE 'bucket' END AS equality_advice,
       if(distinct_values < 1000, 'identity', 'truncate') AS range_advice
FROM keys LEFT JOIN by_value USING (c) LEFT JOIN by_day USING (c)
