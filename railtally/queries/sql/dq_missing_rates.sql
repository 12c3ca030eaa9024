-- uses: raw_numbers
SELECT table_name, 'null_rate' AS check_name, _row_hash, date, taux_de_ponctualite AS rate_text
FROM raw_numbers
WHERE CASE table_name
    WHEN 'region_monthly' THEN taux_de_regularite IS NULL
    WHEN 'axis_monthly' THEN regularite_composite IS NULL
    WHEN 'line_monthly' THEN isnan(n_taux_de_ponctualite) IS NOT FALSE
END
