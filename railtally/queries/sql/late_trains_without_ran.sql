-- uses: staged_rows
SELECT _row_hash, month_start, service, origin_station, destination_station, trains_late_arrival, trains_ran
FROM staged_rows
WHERE trains_late_arrival > trains_ran OR (trains_ran IS NULL AND trains_late_arrival > 0)
