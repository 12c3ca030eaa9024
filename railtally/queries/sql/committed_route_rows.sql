SELECT * FROM route_monthly
WHERE EXISTS (
    FROM load_log
    WHERE status = 'loaded' AND table_name = 'route_monthly'
        AND load_id = _load_id AND dataset_id || '/' || file_name = _source_file
)
