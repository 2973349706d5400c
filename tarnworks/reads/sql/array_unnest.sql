SELECT ts, par_a, sort_a, sort_c, id_1,
       unnest(generate_series(1, greatest(
           len(val_arr_1), len(val_arr_2), len(val_arr_3), len(val_arr_4),
           len(yn_arr), len(tval_1), len(tval_2), len(tval_3))))::INT AS pos,
       unnest(val_arr_1) AS arr_1, unnest(val_arr_2) AS arr_2,
       unnest(val_arr_3) AS arr_3, unnest(val_arr_4) AS arr_4, unnest(yn_arr) AS yn,
       unnest(tval_1) AS t_1, unnest(tval_2) AS t_2, unnest(tval_3) AS t_3
FROM table_a
