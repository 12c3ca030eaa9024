-- uses: cause_shares
SELECT *, est_late_trains / nullif(sum(est_late_trains) OVER (PARTITION BY service, year), 0) AS est_share
FROM (
    SELECT service, year(month_start) AS year, cause_key, cause_label_en, sum(est_late_trains) AS est_late_trains
    FROM cause_shares
    WHERE has_route AND month_start IS NOT NULL AND trains_late_arrival IS NOT NULL
    GROUP BY ALL
)
