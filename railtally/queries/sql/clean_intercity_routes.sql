-- uses: raw_numbers, resolve_name_changes
WITH stations AS (FROM resolve_name_changes WHERE kind = 'station')
SELECT _row_hash, month_start,
    ifnull(origin.canonical_name, trim(depart, ' ')) AS origin_station,
    ifnull(destination.canonical_name, trim(arrivee, ' ')) AS destination_station,
    try_cast(round(n_nombre_de_trains_ayant_circule) AS INT) AS trains_ran,
    IF(trains_ran = 0, NULL, n_taux_de_regularite) AS regularity_pct
FROM raw_numbers
LEFT JOIN stations AS origin ON origin.old_name = trim(depart, ' ')
LEFT JOIN stations AS destination ON destination.old_name = trim(arrivee, ' ')
WHERE table_name = 'intercity_monthly' AND month_start IS NOT NULL
QUALIFY rank() OVER (PARTITION BY date, depart, arrivee ORDER BY _loaded_at DESC, _source_file DESC) = 1
