-- uses: route_panel
SELECT service, origin_station, destination_station, year,
    sum(avg_delay_all_arrival * trains_ran)
        / nullif(sum(trains_ran) FILTER (avg_delay_all_arrival IS NOT NULL), 0) AS avg_delay_all_arrival,
    sum(avg_delay_late_arrival * trains_late_arrival)
        / nullif(sum(trains_late_arrival) FILTER (avg_delay_late_arrival IS NOT NULL), 0) AS avg_delay_late_arrival,
    sum(avg_journey_minutes * trains_ran)
        / nullif(sum(trains_ran) FILTER (avg_journey_minutes IS NOT NULL), 0) AS avg_journey_minutes
FROM route_panel
GROUP BY ALL
