SELECT floor(epoch(date_trunc('hour', ts)) / 3600)::INT AS ts_hour, par_a,
       count(*) AS record_count, min(ts) AS ts_lower, max(ts) AS ts_upper,
       count(*) - count(cnt_1) AS cnt_1_nulls, min(cnt_1) AS cnt_1_lower, max(cnt_1) AS cnt_1_upper,
       count(*) - count(sort_a) AS sort_a_nulls, min(sort_a)[:16] AS sort_a_lower,
       CASE WHEN length(max(sort_a)) <= 16 THEN max(sort_a)
            WHEN unicode(max(sort_a)[16]) = 55295 THEN max(sort_a)[:15] || chr(57344)
            WHEN unicode(max(sort_a)[16]) < 1114111
                THEN max(sort_a)[:15] || chr(unicode(max(sort_a)[16]) + 1) END AS sort_a_upper,
       count(*) - count(sort_b) AS sort_b_nulls, count(*) - count(sort_c) AS sort_c_nulls,
       min(sort_c) AS sort_c_lower, max(sort_c) AS sort_c_upper
FROM table_a
GROUP BY 1, 2
