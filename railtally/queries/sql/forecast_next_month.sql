-- uses: route_observations
SELECT service, origin_station, destination_station,
    (SELECT (max(month_start) + INTERVAL 1 MONTH)::DATE FROM route_panel) AS target_month,
    1 - list_sum(max_by(late, number, 3)) / list_sum(max_by(ran, number, 3)) AS forecast_rate,
    least(count(*), 3)::INT AS months_used, max(month_start) AS last_month_used
FROM route_observations
GROUP BY service, origin_station, destination_station
