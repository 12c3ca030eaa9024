-- uses: raw_numbers
WITH retired AS (SELECT old_name FROM name_changes WHERE kind = 'station' AND old_name <> new_name)
SELECT table_name, check_name, _row_hash, date, depart, arrivee
FROM (
    SELECT *,
        n_nombre_de_trains_ayant_circule = 0 AS zero_ran,
        depart IN (FROM retired) OR arrivee IN (FROM retired) AS retired_station_name
    FROM raw_numbers WHERE table_name = 'intercity_monthly'
) UNPIVOT (fails FOR check_name IN (zero_ran, retired_station_name))
WHERE fails
