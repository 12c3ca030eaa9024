-- The route months that forecasts learn from, numbered within each route.
-- uses: route_panel
SELECT service, origin_station, destination_station, month_start,
    sum(trains_ran)::BIGINT AS ran, sum(trains_late_arrival)::BIGINT AS late,
    row_number() OVER (PARTITION BY service, origin_station, destination_station ORDER BY month_start) AS number
FROM route_panel LEFT JOIN disrupted_months USING (month_start)
WHERE trains_ran IS NOT NULL AND trains_late_arrival IS NOT NULL AND disruption IS NULL
GROUP BY service, origin_station, destination_station, month_start
HAVING ran > 0
