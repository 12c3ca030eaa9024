-- uses: cause_shares
SELECT service, origin_station, destination_station, cause_key, est_late_trains,
    est_late_trains / sum(est_late_trains) OVER route AS est_share
FROM (
    SELECT service, origin_station, destination_station, cause_key, sort_order, sum(est_late_trains) AS est_late_trains
    FROM cause_shares
    WHERE has_route AND month_start IS NOT NULL AND trains_late_arrival IS NOT NULL
    GROUP BY ALL
)
WINDOW route AS (PARTITION BY service, origin_station, destination_station)
QUALIFY isfinite(sum(est_late_trains) OVER route) AND sum(est_late_trains) OVER route > 0
    AND row_number() OVER (route ORDER BY round(est_late_trains, 6) DESC, sort_order NULLS LAST, cause_key) = 1
