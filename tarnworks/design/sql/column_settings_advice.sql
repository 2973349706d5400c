WITH measured AS (
    SELECT column_name,
           (SELECT count([par_b, sort_a, sort_b, sort_c][c]) FROM query_log
            WHERE table_name = 'table_a' AND bench_case IS NULL) AS filter_queries,
           (SELECT count(DISTINCT [par_b, sort_a, sort_b, sort_c][c]) FROM table_a)
               AS distinct_values,
           (SELECT coalesce(max(length([par_b, sort_a, sort_b, sort_c][c])), 0) FROM table_a)::INT
               AS max_length
    FROM (VALUES (1, 'par_b'), (2, 'sort_a'), (3, 'sort_b'), (4, 'sort_c')) keys(c, column_name)
)
SELECT *, row_number() OVER (ORDER BY filter_queries DESC, column_name)::INT AS sort_priority,
       sort_priority <> 1 AND filter_queries > 0 AND distinct_values >= 1000 AS bloom_candidate,
       if(max_length <= 16, 'full', 'truncate(16)') AS metrics_mode
FROM measured
