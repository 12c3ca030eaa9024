-- uses: punctuality_by_month, route_version_history
WITH past AS (
    SELECT service, month_start, true AS existed,
        sum(try_cast(trains_planned::BIGINT - trains_cancelled AS INT))
            FILTER (trains_planned >= trains_cancelled)::BIGINT AS ran_then,
        sum(trains_late_arrival) FILTER (trains_late_arrival >= 0)::BIGINT AS late_then
    FROM typed_route_rows
    WHERE origin_station || destination_station IS NOT NULL AND _row_hash IN (
        SELECT _row_hash FROM route_version_history
        WHERE valid_from < TIMESTAMP '2025-10-01' AND (is_current OR valid_to >= TIMESTAMP '2025-10-01')
    )
    GROUP BY ALL
)
SELECT service, month_start, ran_then, late_then, 1 - late_then / nullif(ran_then, 0) AS rate_then,
    trains_ran AS ran_now, trains_late_arrival AS late_now, punctuality_rate AS rate_now,
    CASE WHEN existed IS NULL THEN 'new'
        WHEN ran_then IS DISTINCT FROM ran_now OR late_then IS DISTINCT FROM late_now THEN 'restated'
        ELSE 'unchanged' END AS status
FROM punctuality_by_month LEFT JOIN past USING (service, month_start)
