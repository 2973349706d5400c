WITH ranked AS (
    SELECT ts::DATE AS ts_day, par_a, par_b, sort_a, sort_b, sort_c, count(*) OVER own AS n,
           [rank() OVER (own ORDER BY sort_a NULLS FIRST, sort_c NULLS FIRST),
            rank() OVER (own ORDER BY sort_b NULLS FIRST, sort_c NULLS FIRST),
            rank() OVER (own ORDER BY par_b, sort_a NULLS FIRST),
            rank() OVER (own ORDER BY par_b, sort_b NULLS FIRST),
            rank() OVER (own ORDER BY ts)] AS ranks
    FROM table_a
    WINDOW own AS (PARTITION BY ts::DATE, par_a)
), cells AS (
    SELECT ts_day, par_a, sort_order, filter_column, 40 * (ranks[o] - 1) // n AS file_no,
           [par_b, sort_a, sort_b, sort_c][c] AS value
    FROM ranked,
         (VALUES (1, 'sort_a,sort_c'), (2, 'sort_b,sort_c'), (3, 'par_b,sort_a'),
                 (4, 'par_b,sort_b'), (5, 'ts')) orders(o, sort_order),
         (VALUES (1, 'par_b'), (2, 'sort_a'), (3, 'sort_b'), (4, 'sort_c')) keys(c, filter_column)
), files AS (
    SELECT * EXCLUDE (value), min(value) AS low, max(value) AS high FROM cells GROUP BY ALL
), lookups AS (
    SELECT DISTINCT ts_day, par_a, filter_column, value FROM cells WHERE value IS NOT NULL
)
SELECT sort_order, filter_column, count(DISTINCT (ts_day, par_a, value)) AS lookups,
       count(*) FILTER (value BETWEEN low AND high) AS files_read, count(*) AS files_total,
       files_read / files_total AS read_share
FROM lookups JOIN files USING (ts_day, par_a, filter_column)
GROUP BY 1, 2
