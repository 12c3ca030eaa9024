-- uses: route_panel
SELECT service, year, count(*) AS rows_tested, count(*) FILTER (fits) AS rows_matching, avg(fits::INT) AS match_rate
FROM (
    SELECT service, year,
        list_bool_and([
            abs(trains - round(trains)) < 0.01 FOR trains IN [share / 100 * trains_late_arrival FOR share IN shares]
        ]) AS fits
    FROM (SELECT *, [*COLUMNS('^cause_')] AS shares FROM route_panel)
    WHERE list_count(shares) = 6 AND trains_late_arrival > 0
)
GROUP BY ALL
