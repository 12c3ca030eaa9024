-- Staged rows with their two surrogate keys. null_part is the text that stands for a null in a key.
-- uses: stage_route_monthly
SELECT *,
    md5(array_to_string(
        [coalesce(part, null_part) FOR part IN [service, origin_station, destination_station]], '-'
    )) AS route_key,
    md5(coalesce(month_start::VARCHAR, null_part) || '-' || route_key) AS punctuality_key,
    service || origin_station || destination_station IS NOT NULL AS has_route
FROM (SELECT *, '_dbt_utils_surrogate_key_null_' AS null_part FROM stage_route_monthly)
