WITH files AS (
    SELECT *, coalesce(sort_a_lower <= sort_a_upper, false) AS bounded
    FROM data_files
    WHERE removed_snapshot_id IS NULL
), measured AS (
    SELECT *,
           max(sort_a_upper) OVER (PARTITION BY table_name, ts_hour, par_a, bounded
                                   ORDER BY sort_a_lower, sort_a_upper, file_path
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
           (SELECT count(*) FROM files
            WHERE table_name = f.table_name AND ts_hour = f.ts_hour AND par_a = f.par_a
              AND f.sort_a_lower BETWEEN sort_a_lower AND sort_a_upper) AS depth
    FROM files f
)
SELECT table_name, ts_hour, par_a, count(*) FILTER (bounded) AS bounded_files,
       count(*) FILTER (NOT bounded) AS unbounded_files,
       count(*) FILTER (bounded AND sort_a_lower < reach) AS overlapping_files,
       coalesce(max(depth) FILTER (bounded), 0) AS max_depth
FROM measured
GROUP BY ALL
