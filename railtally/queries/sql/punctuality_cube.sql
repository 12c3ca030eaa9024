-- uses: route_panel, dim_route, calendar_labels
SELECT service, year, season, touches_paris, count(*) AS route_months,
    sum(trains_ran)::BIGINT AS trains_ran, sum(trains_late_arrival)::BIGINT AS trains_late_arrival,
    1 - sum(trains_late_arrival) / nullif(sum(trains_ran), 0) AS punctuality_rate
FROM route_panel
JOIN dim_route USING (service, origin_station, destination_station)
JOIN calendar_labels ON month_number = month(month_start)
GROUP BY service, CUBE (year, season, touches_paris)
