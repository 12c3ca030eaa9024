-- uses: snapshot_lines
SELECT dataset_id, file_name, min_by(fields, line) AS header, count(*) - 1 AS record_count
FROM snapshot_lines
GROUP BY dataset_id, file_name
HAVING min(len(fields)) = max(len(fields)) AND list_unique(header) = len(header)
