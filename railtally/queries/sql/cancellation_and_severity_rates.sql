-- Adding 0 times a value leaves out of a sum the rows in which that value is null.
-- uses: route_panel
SELECT service, year, 'T' || quarter(month_start) AS quarter,
    sum(trains_cancelled + 0 * trains_planned + 0 * trains_ran)
        / nullif(sum(trains_planned + 0 * trains_cancelled + 0 * trains_ran), 0) AS cancellation_rate,
    sum(trains_late_departure + 0 * trains_ran)
        / nullif(sum(trains_ran + 0 * trains_late_departure), 0) AS late_departure_rate,
    sum(trains_late_15 + 0 * trains_ran) / nullif(sum(trains_ran + 0 * trains_late_15), 0) AS late_15_rate,
    sum(trains_late_30 + 0 * trains_ran) / nullif(sum(trains_ran + 0 * trains_late_30), 0) AS late_30_rate,
    sum(trains_late_60 + 0 * trains_ran) / nullif(sum(trains_ran + 0 * trains_late_60), 0) AS late_60_rate
FROM route_panel
GROUP BY ALL
