-- What a load does with each downloaded file.
-- uses: validate_snapshot_files
WITH files AS (
    SELECT dataset_id, file_name, table_name, sha256(content) AS file_sha256, record_count, accepted
    FROM snapshot_files NATURAL JOIN validate_snapshot_files
)
SELECT *,
    CASE WHEN (dataset_id, file_sha256) IN (SELECT (dataset_id, file_sha256) FROM load_log WHERE status = 'loaded')
            OR bool_or(accepted) OVER earlier_copies THEN 'skipped_known_file'
        WHEN accepted THEN 'loaded' ELSE 'rejected' END AS status
FROM files
WINDOW earlier_copies AS (
    PARTITION BY dataset_id, file_sha256 ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
