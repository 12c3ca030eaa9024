-- The staged panel with the hash of the raw row behind each row.
-- uses: typed_route_rows, latest_route_versions
SELECT _row_hash, month_start, service, origin_station, destination_station, avg_journey_minutes,
    IF(trains_planned < 0, NULL, trains_planned) AS trains_planned,
    IF(trains_cancelled < 0, NULL, trains_cancelled) AS trains_cancelled,
    IF(trains_late_departure < 0, NULL, trains_late_departure) AS trains_late_departure,
    IF(trains_late_arrival < 0, NULL, trains_late_arrival) AS trains_late_arrival,
    IF(not_cancelled < 0, NULL, try_cast(not_cancelled AS INT)) AS trains_ran,
    IF(nested, COLUMNS('^trains_late_\d+$'), NULL) AS "\0",
    IF(avg_delay_late_departure < 0, NULL, avg_delay_late_departure) AS avg_delay_late_departure,
    avg_delay_all_departure,
    IF(avg_delay_late_arrival < 0, NULL, avg_delay_late_arrival) AS avg_delay_late_arrival,
    IF(avg_delay_all_arrival < -15, NULL, avg_delay_all_arrival) AS avg_delay_all_arrival,
    IF(share_total > 0, COLUMNS('^cause_.*'), NULL) AS "\0",
    arrival_comment,
    IF(share_total > 0, share_total, NULL) AS share_total
FROM (
    SELECT *,
        trains_planned::BIGINT - trains_cancelled AS not_cancelled,
        trains_late_60 BETWEEN 0 AND trains_late_30
            AND trains_late_15 BETWEEN trains_late_30 AND trains_late_arrival AS nested,
        list_reduce([*COLUMNS('^cause_')], lambda so_far, share: so_far + share) AS share_total
    FROM typed_route_rows SEMI JOIN latest_route_versions USING (_row_hash)
)
