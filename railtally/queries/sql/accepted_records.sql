-- The records of all accepted files, each as a list in its table's column order and with its row hash.
-- uses: validate_snapshot_files
SELECT *, md5(array_to_string([ifnull(strlen(value) || ':' || value, '-') FOR value IN record], '')) AS _row_hash
FROM (
    SELECT dataset_id, file_name, table_name, line, dataset_id || '/' || file_name AS _source_file,
        [fields[list_position(header, name)] FOR name IN payload] AS record
    FROM snapshot_lines
    JOIN well_formed_files USING (dataset_id, file_name)
    JOIN validate_snapshot_files USING (dataset_id, file_name)
    JOIN payload_columns USING (table_name)
    WHERE accepted AND line > 1
)
