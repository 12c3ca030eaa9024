SELECT dataset_id, sha256(content) AS file_sha256, min(file_name) AS file_name, count(*) AS copies
FROM snapshot_files AS files
WHERE NOT EXISTS (
    FROM load_log WHERE status = 'loaded' AND dataset_id = files.dataset_id AND file_sha256 = sha256(content)
)
GROUP BY ALL
