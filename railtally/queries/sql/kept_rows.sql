-- The staged rows that a clean build keeps.
-- uses: quarantine_failing_rows, route_history
SELECT staged_rows.*
FROM staged_rows
ANTI JOIN quarantine_failing_rows USING (_row_hash)
JOIN route_history AS route
    ON route.service IS NOT DISTINCT FROM staged_rows.service
    AND route.origin_station = staged_rows.origin_station
    AND route.destination_station = staged_rows.destination_station
QUALIFY count(DISTINCT (route.service, route.origin_station, route.destination_station)) OVER (PARTITION BY route_key) = 1
