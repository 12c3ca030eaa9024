-- uses: route_records
WITH pairs AS (
    SELECT dataset_id, file_name, lag(file_name) OVER (PARTITION BY dataset_id ORDER BY file_name) AS previous_file
    FROM validate_snapshot_files WHERE accepted AND table_name = 'route_monthly'
    QUALIFY previous_file IS NOT NULL
), keys AS (
    SELECT dataset_id, file_name, record[:4] AS row_key, list_sort(list(DISTINCT _row_hash)) AS now
    FROM route_records GROUP BY ALL
), previous_keys AS (
    SELECT pairs.dataset_id, pairs.file_name, row_key, now AS before
    FROM pairs JOIN keys ON keys.dataset_id = pairs.dataset_id AND keys.file_name = previous_file
)
SELECT dataset_id, file_name, previous_file,
    count(now) FILTER (before IS NULL) AS keys_added, count(before) FILTER (now IS NULL) AS keys_removed,
    count(*) FILTER (now <> before) AS keys_revised, count(*) FILTER (now = before) AS keys_unchanged
FROM pairs LEFT JOIN (FROM keys NATURAL FULL JOIN previous_keys) USING (dataset_id, file_name)
GROUP BY ALL
