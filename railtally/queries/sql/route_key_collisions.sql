-- uses: route_history
SELECT route_key, service, origin_station, destination_station, months_available, routes_sharing
FROM route_history
JOIN (SELECT route_key, count(*) AS routes_sharing FROM route_history GROUP BY ALL) USING (route_key)
WHERE routes_sharing > 1
