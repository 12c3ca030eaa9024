-- uses: punctuality_by_month
WITH months AS (FROM punctuality_by_month LEFT JOIN disrupted_months USING (month_start))
SELECT hit.service, hit.month_start, hit.disruption, hit.trains_ran, hit.punctuality_rate,
    count(normal.month_start) AS normal_months, avg(normal.trains_ran) AS normal_trains_ran,
    1 - sum(normal.trains_late_arrival) / sum(normal.trains_ran) AS normal_rate
FROM months AS hit
LEFT JOIN months AS normal
    ON normal.service = hit.service AND month(normal.month_start) = month(hit.month_start)
    AND normal.disruption IS NULL AND normal.punctuality_rate IS NOT NULL
WHERE hit.disruption IS NOT NULL
GROUP BY ALL
