WITH lookups AS (
    SELECT *
    FROM query_log
    WHERE table_name = 'table_a' AND par_a_func IS NULL AND ts_from IS NOT NULL
      AND ts_until IS NOT NULL AND par_a_in IS NOT NULL
      AND sort_a IS NOT NULL AND sort_c IS NOT NULL
), matches AS (
    SELECT query_id, ts, cnt_1
    FROM lookups q JOIN table_a t USING (sort_a, sort_c)
    WHERE ts >= ts_from AND ts < ts_until AND list_contains(par_a_in, par_a)
      AND (q.par_b IS NULL OR q.par_b = t.par_b) AND (q.sort_b IS NULL OR q.sort_b = t.sort_b)
)
SELECT query_id, count(ts) AS matched_rows, coalesce(sum(cnt_1), 0)::BIGINT AS cnt_1_sum,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM lookups LEFT JOIN matches USING (query_id)
GROUP BY ALL
