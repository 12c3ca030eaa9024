SELECT *, sum(rows_added) OVER (PARTITION BY table_name ORDER BY started_at, load_id)::BIGINT AS rows_total
FROM (
    SELECT load_id, table_name, min(loaded_at) AS started_at,
        count(*) FILTER (status = 'loaded') AS files_loaded,
        count(*) FILTER (status = 'skipped_known_file') AS files_skipped,
        sum(ifnull(rows_in_file, 0))::BIGINT AS rows_read, sum(rows_inserted)::BIGINT AS rows_added
    FROM (SELECT DISTINCT * FROM load_log)
    GROUP BY ALL
)
