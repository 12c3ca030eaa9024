-- uses: raw_rows
SELECT table_name, split_part(_source_file, '/', 1) AS dataset_id,
    max(month_start) AS last_month, max(_loaded_at) AS last_added_at,
    date_diff('month', max(month_start), max(max(month_start)) OVER (PARTITION BY table_name))::INT AS months_behind
FROM raw_rows
GROUP BY table_name, dataset_id
