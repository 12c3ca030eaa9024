-- Each observation after a route's first, with its own rate and what the three-month rule forecast for it.
-- uses: route_observations
SELECT service, origin_station, destination_station, scored.month_start, scored.ran,
    1 - scored.late / scored.ran AS actual, 1 - sum(earlier.late) / sum(earlier.ran) AS forecast
FROM route_observations AS scored
JOIN route_observations AS earlier USING (service, origin_station, destination_station)
WHERE scored.number - earlier.number BETWEEN 1 AND 3
GROUP BY ALL
