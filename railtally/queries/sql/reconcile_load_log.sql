-- uses: raw_rows
SELECT table_name, load_id, source_file,
    ifnull(stored, 0) AS stored_rows, ifnull(entries, 0) AS log_entries, ifnull(logged, 0) AS logged_rows
FROM (
    SELECT table_name, _load_id AS load_id, _source_file AS source_file, count(*) AS stored FROM raw_rows GROUP BY ALL
) NATURAL FULL JOIN (
    SELECT table_name, load_id, dataset_id || '/' || file_name AS source_file,
        count(*) AS entries, sum(rows_inserted)::BIGINT AS logged
    FROM load_log WHERE status = 'loaded' GROUP BY ALL
)
WHERE stored_rows <> logged_rows OR log_entries <> 1
