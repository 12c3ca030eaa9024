-- uses: raw_numbers
SELECT table_name, 'region_balance' AS check_name, _row_hash, date, region,
    n_nombre_de_trains_programmes AS planned, n_nombre_de_trains_annules AS cancelled,
    n_nombre_de_trains_ayant_circule AS ran
FROM raw_numbers
WHERE table_name = 'region_monthly' AND planned - cancelled <> ran
