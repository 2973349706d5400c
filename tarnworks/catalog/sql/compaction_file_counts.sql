WITH partitions AS (
    SELECT s.snapshot_id, s.table_name,
           ceil(sum(if(f.removed_snapshot_id = s.snapshot_id, file_size_in_bytes, 0)) / 2 ** 29) AS expected,
           count(*) FILTER (f.added_snapshot_id = s.snapshot_id) AS written
    FROM table_snapshots s
    JOIN data_files f ON s.snapshot_id IN (f.added_snapshot_id, f.removed_snapshot_id)
    WHERE s.operation = 'replace'
    GROUP BY s.snapshot_id, s.table_name, f.ts_hour, f.par_a
)
SELECT snapshot_id, table_name, count(*) AS partition_count,
       sum(expected)::BIGINT AS expected_files, sum(written)::BIGINT AS written_files,
       count(*) FILTER (abs(written - expected) > 1) AS partitions_off
FROM partitions
GROUP BY ALL
