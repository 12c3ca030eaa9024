-- uses: route_panel
SELECT service, month_start, sum(trains_ran)::BIGINT AS trains_ran,
    sum(trains_late_arrival)::BIGINT AS trains_late_arrival,
    1 - sum(trains_late_arrival) / nullif(sum(trains_ran), 0) AS punctuality_rate
FROM route_panel
GROUP BY ALL
