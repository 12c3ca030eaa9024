-- uses: route_panel
SELECT service, origin_station, destination_station, period_end AS month_start,
    count(DISTINCT route_panel.month_start) AS months_present,
    sum(trains_ran)::BIGINT AS trains_ran, sum(trains_late_arrival)::BIGINT AS trains_late_arrival,
    1 - sum(trains_late_arrival) / nullif(sum(trains_ran), 0) AS punctuality_rate
FROM (SELECT DISTINCT service, origin_station, destination_station, month_start AS period_end FROM route_panel)
JOIN route_panel USING (service, origin_station, destination_station)
WHERE date_diff('month', route_panel.month_start, period_end) BETWEEN 0 AND 11
GROUP BY ALL
