-- uses: well_formed_files
WITH files AS (
    SELECT dataset_id, file_name, table_name, header,
        first(dataset_id || '/' || file_name) OVER in_order AS first_file, first(header) OVER in_order AS columns
    FROM well_formed_files JOIN snapshot_files USING (dataset_id, file_name)
    WINDOW in_order AS (PARTITION BY table_name ORDER BY file_name, dataset_id)
)
SELECT table_name, first_file, columns AS payload_columns,
    count(*) FILTER (line = 1 AND NOT list_has_all(columns, header)) AS files_refused,
    count(DISTINCT [fields[list_position(header, name)] FOR name IN columns])
        FILTER (line > 1 AND list_has_all(columns, header)) AS rows_total
FROM files JOIN snapshot_lines USING (dataset_id, file_name)
GROUP BY table_name, first_file, columns
