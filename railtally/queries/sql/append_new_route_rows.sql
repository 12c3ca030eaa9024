-- uses: route_records, stored_records
SELECT DISTINCT ON (record) * EXCLUDE (dataset_id, file_name, record)
FROM route_records ANTI JOIN stored_records USING (record)
ORDER BY file_name, dataset_id
