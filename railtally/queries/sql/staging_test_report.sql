-- uses: staged_key_collisions, late_trains_without_ran, delay_causes_long, route_history
WITH keys AS (
    SELECT 'route_history' AS model, 'route_key' AS subject, list(route_key) AS found FROM route_history
    UNION ALL SELECT 'delay_causes', 'cause_key', list(cause_key) FROM delay_causes
    UNION ALL SELECT 'foreign_stations', 'station', list(station) FROM foreign_stations
    UNION ALL SELECT 'disrupted_months', 'month_start', list(month_start::VARCHAR) FROM disrupted_months
), on_panel(test, subject, failures) AS (
    SELECT 'unique_combination', '*', count(*) FROM staged_key_collisions
    UNION ALL SELECT 'late_within_ran', '*', count(*) FROM late_trains_without_ran
    UNION ALL SELECT 'not_null', 'month_start', count(*) - count(month_start) FROM staged_rows
    UNION ALL SELECT 'not_null', 'origin_station', count(*) - count(origin_station) FROM staged_rows
    UNION ALL SELECT 'not_null', 'destination_station', count(*) - count(destination_station) FROM staged_rows
    UNION ALL SELECT 'accepted_range', 'trains_ran', count(*) FROM staged_rows WHERE trains_ran < 0
    UNION ALL SELECT 'accepted_range', 'avg_delay_all_arrival', count(*) FROM staged_rows
        WHERE avg_delay_all_arrival < -15
    UNION ALL SELECT 'accepted_values', 'service', count(DISTINCT service) FROM staged_rows
        WHERE service NOT IN ('National', 'International')
), counted(model, test, subject, failures) AS (
    SELECT 'stage_route_monthly', * FROM on_panel
    UNION ALL SELECT 'delay_causes_long', 'unique_combination', '*', count(*) FROM (
        SELECT 1 FROM delay_causes_long
        GROUP BY month_start, service, origin_station, destination_station, cause_key HAVING count(*) > 1
    )
    UNION ALL SELECT model, 'not_null', subject, ifnull(len(found) - list_count(found), 0) FROM keys
    UNION ALL SELECT model, 'unique', subject,
        ifnull(len([copies FOR copies IN map_values(list_histogram(found)) IF copies > 1]), 0) FROM keys
)
SELECT *, IF(failures = 0, 'pass', 'error') AS status FROM counted
