SELECT run_id, wave, count(*) AS group_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(coalesce(sample_seconds, 0)::BIGINT + coalesce(write_seconds, 0)) AS wave_seconds,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY run_id), 0) AS data_share,
       wave_seconds / nullif(sum(wave_seconds) OVER (PARTITION BY run_id), 0) AS time_share
FROM (SELECT run_id, unnest(file_groups, recursive := true) FROM run_metrics)
WHERE wave IS NOT NULL
GROUP BY 1, 2
