-- uses: route_panel, dim_route
SELECT service, origin_country, destination_country, year,
    count(DISTINCT (origin_station, destination_station)) AS routes,
    sum(trains_ran)::BIGINT AS trains_ran, sum(trains_late_arrival)::BIGINT AS trains_late_arrival,
    1 - sum(trains_late_arrival) / nullif(sum(trains_ran), 0) AS punctuality_rate
FROM route_panel JOIN dim_route USING (service, origin_station, destination_station)
GROUP BY ALL
