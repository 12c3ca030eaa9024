-- The accepted route records as columns, which take their names from the empty first branch.
-- uses: accepted_records
SELECT NULL AS dataset_id, NULL AS file_name, _row_hash, COLUMNS('^[a-z]'), _source_file,
    [*COLUMNS('^[a-z]')] AS record
FROM route_monthly WHERE false
UNION ALL
SELECT dataset_id, file_name, _row_hash,
    record[1], record[2], record[3], record[4], record[5], record[6], record[7], record[8],
    record[9], record[10], record[11], record[12], record[13], record[14], record[15], record[16],
    record[17], record[18], record[19], record[20], record[21], record[22], record[23], record[24],
    _source_file, record
FROM accepted_records WHERE table_name = 'route_monthly'
