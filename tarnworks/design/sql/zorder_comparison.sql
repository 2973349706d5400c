WITH cells AS (
    SELECT ts::DATE AS ts_day, par_a, sort_a, sort_c, count(*) OVER day AS all_rows,
           256 * (rank() OVER (day ORDER BY sort_a NULLS FIRST) - 1) // count(*) OVER day AS a,
           256 * (rank() OVER (day ORDER BY sort_c NULLS FIRST) - 1) // count(*) OVER day AS c
    FROM table_a
    WINDOW day AS (PARTITION BY ts::DATE, par_a)
), interleaved AS (
    SELECT *, list_sum([(2 * ((a >> i) & 1) + ((c >> i) & 1)) << (2 * i) FOR i IN range(8)]) AS z
    FROM cells
), ranked AS (
    SELECT *, rank() OVER (day ORDER BY sort_a NULLS FIRST, sort_c NULLS FIRST) AS "sort_a,sort_c",
           rank() OVER (day ORDER BY sort_c NULLS FIRST, sort_a NULLS FIRST) AS "sort_c,sort_a",
           rank() OVER (day ORDER BY z) AS z_value
    FROM interleaved
    WINDOW day AS (PARTITION BY ts_day, par_a)
), placed AS (
    SELECT sort_order, ts_day, par_a, filter_column, value, 40 * (place - 1) // all_rows AS file_no
    FROM (FROM ranked UNPIVOT (place FOR sort_order IN ("sort_a,sort_c", "sort_c,sort_a", z_value)))
    UNPIVOT INCLUDE NULLS (value FOR filter_column IN (sort_a, sort_c))
), files AS (
    SELECT * EXCLUDE (value), min(value) AS lower, max(value) AS upper FROM placed GROUP BY ALL
), lookups AS (
    SELECT DISTINCT * EXCLUDE (file_no) FROM placed WHERE value IS NOT NULL
)
SELECT sort_order, filter_column, count(DISTINCT (ts_day, par_a, value)) AS lookups,
       count(*) FILTER (value BETWEEN lower AND upper) AS files_read, count(*) AS files_total,
       files_read / files_total AS read_share
FROM lookups JOIN files USING (sort_order, ts_day, par_a, filter_column)
GROUP BY sort_order, filter_column
