-- uses: current_rate_rows, payload_columns
SELECT table_name, _row_hash, name[3:] AS indicator, entity, month_start,
    IF(rate BETWEEN 0 AND 100, rate, NULL) AS rate_pct
FROM current_rate_rows UNPIVOT INCLUDE NULLS (rate FOR name IN (COLUMNS('^n_(taux|regularite|ponctualite)_')))
JOIN payload_columns USING (table_name)
WHERE list_contains(payload, name[3:])
