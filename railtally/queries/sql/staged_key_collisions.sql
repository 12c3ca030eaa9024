-- uses: staged_rows
SELECT month_start, service, origin_station, destination_station,
    count(*) AS copies, list(_row_hash ORDER BY _row_hash) AS row_hashes
FROM staged_rows
GROUP BY ALL
HAVING copies > 1
