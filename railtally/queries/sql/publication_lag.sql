-- uses: route_version_history, route_numbers
SELECT kind, lag_months, count(*) AS row_count, cumulative_share
FROM (
    SELECT IF(version_no = 1, 'first', 'revision') AS kind,
        date_diff('month', month_start, valid_from::DATE)::INT AS lag_months,
        cume_dist() OVER (PARTITION BY kind ORDER BY lag_months) AS cumulative_share
    FROM route_version_history JOIN route_numbers USING (_row_hash)
    WHERE month_start IS NOT NULL
)
GROUP BY ALL
