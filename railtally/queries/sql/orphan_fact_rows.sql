-- uses: fact_punctuality
WITH earlier AS (
    SELECT month_start, service, origin_station, destination_station FROM typed_route_rows
    WHERE _row_hash IN (SELECT _row_hash FROM route_monthly WHERE _loaded_at < TIMESTAMP '2025-10-01')
), earlier_routes AS (
    SELECT route_key FROM keyed_rows AS now SEMI JOIN earlier
        ON now.service IS NOT DISTINCT FROM earlier.service
        AND now.origin_station IS NOT DISTINCT FROM earlier.origin_station
        AND now.destination_station IS NOT DISTINCT FROM earlier.destination_station
)
SELECT 'month_start' AS column_name, month_start::VARCHAR AS missing_value, count(*) AS fact_rows
FROM fact_punctuality
WHERE month_start IS NOT NULL AND (
    month_start BETWEEN (SELECT min(month_start) FROM earlier) AND (SELECT max(month_start) FROM earlier)
) IS NOT TRUE
GROUP BY ALL
UNION ALL
SELECT 'route_key', route_key, count(*) FROM fact_punctuality ANTI JOIN earlier_routes USING (route_key) GROUP BY ALL
