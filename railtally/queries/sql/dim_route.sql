-- uses: route_history
SELECT route_key, service, origin_station, destination_station,
    ends[1] || ' → ' || ends[2] AS route_label,
    list_min(ends) || ' ↔ ' || list_max(ends) AS route_pair,
    ifnull((SELECT country FROM foreign_stations WHERE station = ends[1]), 'France') AS origin_country,
    ifnull((SELECT country FROM foreign_stations WHERE station = ends[2]), 'France') AS destination_country,
    CAST(starts_with(ends[1], 'PARIS ') OR starts_with(ends[2], 'PARIS ') AS INT) AS touches_paris,
    first_month, last_month, months_available
FROM (SELECT *, [origin_station, destination_station] AS ends FROM route_history)
