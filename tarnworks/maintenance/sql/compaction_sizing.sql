WITH ranges AS (
    SELECT range::INT AS from_hour, from_hour + 1 AS until_hour FROM range(485688, 485980)
    UNION ALL
    SELECT range::INT, range::INT + 24 FROM range(485688, 485688 + 12 * 24, 24)
), sized AS (
    SELECT *, (SELECT coalesce(sum(file_size_in_bytes), 0) FROM data_files
               WHERE table_name = t.table_name AND removed_snapshot_id IS NULL
                 AND ts_hour >= from_hour AND ts_hour < until_hour)::BIGINT AS total_bytes
    FROM lake_tables t, ranges
    WHERE table_group = 'hourly'
), judged AS (
    SELECT *, total_bytes / 2 ^ 30 NOT BETWEEN 0.1 AND 500 AS fallback,
           (total_bytes * 32 + 107374182399) // 107374182400 AS wanted
    FROM sized
)
SELECT table_name, from_hour, until_hour, total_bytes,
       if(fallback, com_num_executor, least(greatest(wanted, 4), 32))::INT AS executors,
       CASE WHEN fallback THEN 'fallback' WHEN wanted > 32 THEN 'capped' ELSE 'sized' END AS basis
FROM judged
