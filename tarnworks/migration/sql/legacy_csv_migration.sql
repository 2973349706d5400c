WITH patterns AS (
    SELECT '(\\N|-?[0-9]+)' AS i, '(\\N|-?[0-9]+(\.[0-9]+)?)' AS d,
           '(' || i || '(;' || i || ')*)?' AS ints, '(' || d || '(;' || d || ')*)?' AS doubles
), fields AS (
    SELECT sort_b, [nullif(x, '\N') FOR x IN string_split(line, ',')] AS f,
           [if(x = '', [], [nullif(e, '\N') FOR e IN string_split(x, ';')]) FOR x IN f] AS a
    FROM legacy_lines, patterns
    WHERE regexp_full_match(line, concat_ws(',',
        '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}(,[^,]*){5}', d, d, i, i,
        ints, ints, doubles, doubles, '[^,]*', doubles, doubles, doubles))
)
SELECT try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%f') AS ts, f[2] AS par_a, f[3] AS par_b,
       f[4] AS sort_a, sort_b, f[5] AS sort_c, f[6] AS id_1,
       f[7]::DOUBLE AS val_1, f[8]::DOUBLE AS val_2, f[9]::INT AS cnt_1, f[10]::INT AS cnt_2,
       a[11]::INT[] AS val_arr_1, a[12]::INT[] AS val_arr_2,
       a[13]::DOUBLE[] AS val_arr_3, a[14]::DOUBLE[] AS val_arr_4, a[15] AS yn_arr,
       a[16]::DOUBLE[] AS tval_1, a[17]::DOUBLE[] AS tval_2, a[18]::DOUBLE[] AS tval_3
FROM fields
WHERE ts IS NOT NULL AND par_a IS NOT NULL AND par_b IS NOT NULL
  AND len([x FOR x IN flatten(a[9:12]) IF x IS NOT NULL AND try_cast(x AS INT) IS NULL]) = 0
