-- uses: raw_numbers, payload_columns
SELECT table_name, 'rate_range' AS check_name, _row_hash, date,
    list(name[3:] ORDER BY list_position(payload, name[3:])) AS bad_columns
FROM (UNPIVOT raw_numbers ON COLUMNS('^n_(prct|taux|regularite|ponctualite)_'))
JOIN payload_columns USING (table_name)
WHERE value < 0 OR value > 100
GROUP BY table_name, _row_hash, date
