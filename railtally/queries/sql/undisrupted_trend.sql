-- uses: route_panel
SELECT service, year, count(DISTINCT month_start) AS months,
    count(DISTINCT month_start) FILTER (disruption IS NOT NULL) AS months_disrupted,
    1 - sum(trains_late_arrival) / nullif(sum(trains_ran), 0) AS rate_all,
    1 - sum(trains_late_arrival) FILTER (disruption IS NULL)
        / nullif(sum(trains_ran) FILTER (disruption IS NULL), 0) AS rate_undisrupted
FROM route_panel LEFT JOIN disrupted_months USING (month_start)
GROUP BY ALL
