SELECT query_id, table_name,
       if(ts_from IS NULL AND ts_until IS NULL, ['ts'], []) || if(par_a_in IS NULL, ['par_a'], [])
           || if(sort_a IS NULL, ['sort_a'], []) || if(sort_c IS NULL, ['sort_c'], [])
           AS missing_filters,
       CASE WHEN ts_form = 'instant' THEN 'ts_equality'
            WHEN 'ts' IN missing_filters THEN 'all_days_scanned'
            WHEN 'par_a' IN missing_filters THEN 'all_par_a_scanned'
            WHEN par_a_func IS NOT NULL THEN 'function_on_par_a'
            WHEN 'sort_a' IN missing_filters THEN 'no_file_skipping'
            WHEN 'sort_c' IN missing_filters THEN 'weak_file_skipping'
            ELSE 'ok' END AS finding
FROM query_log
