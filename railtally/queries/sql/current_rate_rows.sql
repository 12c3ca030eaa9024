-- The newest version of each dated row of the regional, suburban, axis and national tables.
-- uses: raw_numbers
SELECT DISTINCT ON (table_name, date, region, ligne, axe) *, coalesce(region, ligne, axe) AS entity
FROM raw_numbers
WHERE table_name NOT IN ('route_monthly', 'intercity_monthly') AND month_start IS NOT NULL
ORDER BY _loaded_at DESC, _source_file DESC, _row_hash DESC
