-- uses: staged_key_collisions, late_trains_without_ran
SELECT _row_hash, month_start, service, origin_station, destination_station,
    [reason FOR reason IN slots IF reason IS NOT NULL] AS reasons
FROM (
    SELECT *, [
        IF(month_start IS NULL OR origin_station IS NULL OR destination_station IS NULL, 'null_key', NULL),
        IF(service NOT IN ('National', 'International'), 'unknown_service', NULL),
        IF(_row_hash IN (SELECT unnest(row_hashes) FROM staged_key_collisions), 'repeated_key', NULL),
        IF(trains_planned IS NULL, 'no_planned', NULL),
        IF(_row_hash IN (SELECT _row_hash FROM late_trains_without_ran), 'late_over_ran', NULL),
        IF(list_min(shares) < 0 OR list_max(shares) > 100, 'share_range', NULL),
        IF(abs(share_total - 100) > 0.5, 'share_total', NULL)
    ] AS slots
    FROM (SELECT *, [*COLUMNS('^cause_')] AS shares FROM staged_rows)
)
WHERE list_count(slots) > 0
