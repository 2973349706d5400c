WITH counts AS (
    SELECT ts::DATE AS ts_day, level, column_name,
           if(level <> 'day', hour(ts), NULL) AS own_hour,
           if(level LIKE 'hour+%', par_a, NULL) AS own_par_a,
           CASE level[12:] WHEN 'par_b' THEN par_b WHEN 'sort_a' THEN sort_a
                           WHEN 'sort_b' THEN sort_b END AS own_key,
           count(DISTINCT [par_b, sort_a, sort_b, sort_c][c]) AS n
    FROM table_a,
         (VALUES ('day'), ('hour'), ('hour+par_a'), ('hour+par_a+par_b'), ('hour+par_a+sort_a'),
                 ('hour+par_a+sort_b')) levels(level),
         (VALUES (1, 'par_b'), (2, 'sort_a'), (3, 'sort_b'), (4, 'sort_c')) keys(c, column_name)
    GROUP BY ALL
)
SELECT ts_day, level, column_name, count(*) AS group_count, avg(n) AS avg_distinct,
       max(n) AS max_distinct
FROM counts
GROUP BY ALL
