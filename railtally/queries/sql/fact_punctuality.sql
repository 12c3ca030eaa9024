-- uses: keyed_rows
SELECT punctuality_key, month_start, route_key, trains_planned, trains_cancelled, trains_ran, trains_late_arrival,
    trains_ran - trains_late_arrival AS trains_on_time,
    COLUMNS('^trains_late_\d+$'), trains_late_departure,
    trains_ran * avg_delay_all_arrival AS delay_minutes_all_arrival,
    trains_late_arrival * avg_delay_late_arrival AS delay_minutes_late_arrival,
    trains_ran * avg_journey_minutes AS journey_minutes,
    IF(cause_external_pct IS NULL, 0, 1) AS has_cause_data,
    arrival_comment
FROM keyed_rows
WHERE has_route
