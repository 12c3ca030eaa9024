-- uses: raw_rows
SELECT table_name, 'duplicate_key' AS check_name, date, service,
    coalesce(gare_depart, depart) AS origin, coalesce(gare_arrivee, arrivee) AS destination, count(*) AS copies
FROM raw_rows
WHERE table_name IN ('route_monthly', 'intercity_monthly')
GROUP BY ALL
HAVING copies > 1
