-- uses: route_panel
WITH planned AS (
    SELECT month_start, sum(trains_planned)::BIGINT AS trains_planned
    FROM route_panel WHERE service = 'National' AND trains_planned IS NOT NULL GROUP BY ALL
), baseline AS (SELECT nullif(trains_planned, 0) FROM planned WHERE month_start = DATE '2020-02-01')
SELECT month_start, trains_planned, trains_planned / (FROM baseline) AS baseline_ratio,
    (4 * trains_planned < 3 * (FROM baseline)) IS TRUE AS detected,
    disruption IS NOT NULL AS listed
FROM planned LEFT JOIN disrupted_months USING (month_start)
