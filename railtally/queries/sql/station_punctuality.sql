-- uses: route_panel
SELECT service, station, year, trains_departed, departure_rate, trains_arrived, arrival_rate
FROM (
    SELECT service, origin_station AS station, year, sum(trains_ran)::BIGINT AS trains_departed,
        1 - sum(trains_late_departure) / nullif(sum(trains_ran), 0) AS departure_rate
    FROM route_panel GROUP BY ALL
) FULL JOIN (
    SELECT service, destination_station AS station, year, sum(trains_ran)::BIGINT AS trains_arrived,
        1 - sum(trains_late_arrival) / nullif(sum(trains_ran), 0) AS arrival_rate
    FROM route_panel GROUP BY ALL
) USING (service, station, year)
