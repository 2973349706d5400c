WITH cells AS (
    SELECT ts::DATE AS ts_day, par_a, sort_a, sort_c,
           (256 * (rank() OVER (own ORDER BY sort_a NULLS FIRST) - 1) // count(*) OVER own)::INT
               AS cell_a,
           (256 * (rank() OVER (own ORDER BY sort_c NULLS FIRST) - 1) // count(*) OVER own)::INT
               AS cell_c
    FROM table_a
    WINDOW own AS (PARTITION BY ts::DATE, par_a)
)
SELECT ts_day, par_a, sort_a, sort_c, count(*) AS row_count, cell_a, cell_c,
       list_sum([(((cell_a >> i) & 1) << (2 * i + 1)) + (((cell_c >> i) & 1) << (2 * i))
                 FOR i IN range(8)])::INT AS z_value
FROM cells
GROUP BY ALL
