-- The staged rows that metrics are computed from.
-- uses: stage_route_monthly
SELECT *, year(month_start) AS year
FROM stage_route_monthly
WHERE COLUMNS(['month_start', 'service', 'origin_station', 'destination_station']) IS NOT NULL
