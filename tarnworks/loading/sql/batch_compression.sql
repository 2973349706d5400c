WITH receipts AS (
    SELECT table_name, summary['batch_id'] AS batch_id, snapshot_id, committed_at, operation
    FROM table_snapshots
    WHERE summary['batch_id'] <> ''
), jobs AS (
    SELECT *,
           CASE WHEN json_valid(param) THEN
               CASE WHEN json_type(param, '$.files') = 'ARRAY'
                    THEN json_extract(param, '$.files[*]') END
           END AS entries
    FROM job_history
), sized AS (
    SELECT table_name, stat_desc AS batch_id, conn_id,
           list_sum([try_cast(e ->> '$.size' AS BIGINT) FOR e IN entries
                     IF json_type(e, '$.size') IN ('BIGINT', 'UBIGINT')]) AS bytes
    FROM jobs
), batches AS (
    SELECT table_name, batch_id, first(snapshot_id ORDER BY committed_at, snapshot_id) AS first_id
    FROM receipts
    WHERE operation = 'append'
    GROUP BY ALL
), totals AS (
    SELECT table_name, batch_id, count(conn_id) AS jobs,
           coalesce(sum(bytes), 0)::BIGINT AS source_bytes,
           (SELECT coalesce(sum(file_size_in_bytes), 0) FROM data_files
            WHERE added_snapshot_id = first_id)::BIGINT AS stored_bytes
    FROM batches LEFT JOIN sized USING (table_name, batch_id)
    GROUP BY table_name, batch_id, first_id
)
SELECT *, stored_bytes / nullif(source_bytes, 0) AS ratio FROM totals
