-- uses: keyed_rows
SELECT DISTINCT route_key, service, origin_station, destination_station,
    min(month_start) OVER route AS first_month,
    max(month_start) OVER route AS last_month,
    count(*) OVER route AS months_available
FROM keyed_rows
WINDOW route AS (PARTITION BY service, origin_station, destination_station)
