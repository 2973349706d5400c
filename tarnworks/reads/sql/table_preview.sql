SELECT row_number() OVER (ORDER BY ts, par_a, par_b, sort_a NULLS FIRST, sort_b NULLS FIRST,
                                   sort_c NULLS FIRST, id_1 NULLS FIRST)::INT AS row_no,
       ts, par_a, par_b, sort_a, sort_b, sort_c, id_1
FROM table_a
QUALIFY row_no <= 5
