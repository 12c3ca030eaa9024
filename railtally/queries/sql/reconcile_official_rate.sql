-- uses: punctuality_by_month
SELECT month_start, 100 * punctuality_rate AS computed_pct, official_pct, computed_pct - official_pct AS gap_points
FROM punctuality_by_month
LEFT JOIN (
    SELECT DISTINCT ON (month_start) month_start, n_regularite_composite AS official_pct
    FROM raw_numbers WHERE table_name = 'national_monthly'
    ORDER BY _loaded_at DESC, _source_file DESC, _row_hash DESC
) USING (month_start)
WHERE service = 'National'
