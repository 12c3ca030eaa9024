-- uses: route_panel
SELECT service, month_start, incident, count(DISTINCT (origin_station, destination_station)) AS routes,
    sum(trains_late_arrival)::BIGINT AS trains_late_arrival
FROM (
    SELECT *,
        unnest(list_distinct([trim(line, ' ') FOR line IN regexp_split_to_array(arrival_comment, '\r|\n')])) AS incident
    FROM route_panel
)
WHERE incident <> ''
GROUP BY ALL
