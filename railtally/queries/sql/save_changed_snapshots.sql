SELECT dataset_id, file_name, sha256(content) AS file_sha256, strlen(content) AS size_bytes,
    content IS DISTINCT FROM lag(content) OVER (PARTITION BY dataset_id ORDER BY file_name) AS saved
FROM snapshot_files
