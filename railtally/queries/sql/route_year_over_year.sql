-- uses: route_panel
WITH rates AS (
    SELECT service, origin_station, destination_station, month_start,
        1 - sum(trains_late_arrival) / nullif(sum(trains_ran), 0) AS punctuality_rate
    FROM route_panel GROUP BY ALL
), priors AS (
    SELECT service, origin_station, destination_station, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
        punctuality_rate AS prior_rate
    FROM rates
), listed AS (SELECT month_start FROM disrupted_months WHERE disruption IS NOT NULL)
SELECT *, 100 * (punctuality_rate - prior_rate) AS change_points,
    month_start IN (FROM listed) OR (month_start - INTERVAL 1 YEAR)::DATE IN (FROM listed) AS disrupted
FROM rates NATURAL LEFT JOIN priors
