-- uses: route_panel
SELECT service, origin_station, destination_station,
    (month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
    (next_present - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', month_start, next_present) - 1)::INT AS months_missing
FROM (
    SELECT *,
        lead(month_start) OVER (PARTITION BY service, origin_station, destination_station ORDER BY month_start)
            AS next_present
    FROM route_panel
)
WHERE months_missing > 0
