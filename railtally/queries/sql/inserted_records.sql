-- The records that a load adds, each under the first loaded file that holds it.
-- uses: file_statuses, accepted_records, stored_records
SELECT DISTINCT ON (table_name, record) *
FROM accepted_records
SEMI JOIN (FROM file_statuses WHERE status = 'loaded') USING (dataset_id, file_name)
ANTI JOIN stored_records USING (table_name, record)
ORDER BY file_name, dataset_id
