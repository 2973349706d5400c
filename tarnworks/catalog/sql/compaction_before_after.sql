WITH inputs AS (
    SELECT removed_snapshot_id AS snapshot_id, count(*) AS files, sum(file_size_in_bytes) AS bytes,
           sum(record_count) AS records,
           sum(file_size_in_bytes) FILTER (file_size_in_bytes / 1048576 BETWEEN 384 AND 921.6)
               AS wasted
    FROM data_files
    GROUP BY ALL
), outputs AS (
    SELECT added_snapshot_id AS snapshot_id, count(*) AS files, sum(file_size_in_bytes) AS bytes,
           sum(record_count) AS records,
           count(*) FILTER (file_size_in_bytes < 384 * 1048576) AS small
    FROM data_files
    GROUP BY ALL
)
SELECT snapshot_id, table_name,
       coalesce(i.files, 0) AS files_before, coalesce(o.files, 0) AS files_after,
       coalesce(i.bytes, 0)::BIGINT AS bytes_before, coalesce(o.bytes, 0)::BIGINT AS bytes_after,
       coalesce(i.records, 0) = coalesce(o.records, 0) AS records_kept,
       coalesce(small, 0) AS small_after, coalesce(wasted, 0)::BIGINT AS wasted_bytes,
       wasted_bytes / nullif(bytes_before, 0) AS wasted_share
FROM table_snapshots
LEFT JOIN inputs i USING (snapshot_id)
LEFT JOIN outputs o USING (snapshot_id)
WHERE operation = 'replace'
