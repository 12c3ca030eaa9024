SELECT 'route_monthly' AS table_name, 'service_overlap' AS check_name, date, gare_depart, gare_arrivee,
    international_row, national_row
FROM (
    SELECT date, gare_depart, gare_arrivee, _row_hash AS international_row
    FROM route_monthly WHERE service = 'International'
) NATURAL JOIN (
    SELECT date, gare_depart, gare_arrivee, _row_hash AS national_row
    FROM route_monthly WHERE service = 'National'
)
