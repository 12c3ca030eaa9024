-- uses: route_records, stored_records, latest_route_versions
WITH newest AS (SELECT dataset_id, max(file_name) AS file_name FROM route_records GROUP BY ALL),
shown AS (
    SELECT dataset_id, record[:4] AS row_key, record AS shown_record,
        EXISTS (FROM stored_records WHERE stored_records.record = route_records.record) AS is_stored
    FROM route_records NATURAL JOIN newest
), current AS (
    SELECT *, record[:4] AS row_key, split_part(_source_file, '/', 1) AS dataset_id
    FROM (SELECT *, [*COLUMNS('^[a-z]')] AS record FROM latest_route_versions)
)
SELECT _row_hash, date, service, gare_depart, gare_arrivee, file_name AS newest_file,
    CASE bool_or(is_stored) WHEN true THEN 'reverted' WHEN false THEN 'revised' ELSE 'withdrawn' END AS reason
FROM current JOIN newest USING (dataset_id) LEFT JOIN shown USING (dataset_id, row_key)
GROUP BY ALL
HAVING count(*) FILTER (shown_record = record) = 0
