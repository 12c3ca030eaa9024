-- uses: raw_rows, payload_columns
SELECT table_name, count(_row_hash) AS row_count, min(date) AS first_month, max(date) AS last_month,
    count(DISTINCT date) AS months
FROM payload_columns LEFT JOIN raw_rows USING (table_name)
GROUP BY ALL
