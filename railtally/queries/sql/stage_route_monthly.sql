-- uses: staged_rows
SELECT * EXCLUDE (_row_hash, share_total) FROM staged_rows
