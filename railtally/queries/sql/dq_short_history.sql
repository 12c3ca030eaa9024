-- uses: raw_rows
SELECT table_name, 'short_history' AS check_name, service, coalesce(gare_depart, region) AS name,
    gare_arrivee AS destination, count(*) AS row_count, table_months
FROM raw_rows
JOIN (SELECT table_name, count(DISTINCT date) AS table_months FROM raw_rows GROUP BY ALL) USING (table_name)
WHERE table_name IN ('route_monthly', 'region_monthly')
GROUP BY ALL
HAVING row_count < table_months
