SELECT _row_hash, date, service, gare_depart, gare_arrivee, _source_file,
    row_number() OVER versions::INT AS version_no, _loaded_at AS valid_from,
    lead(_loaded_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM route_monthly
WINDOW versions AS (PARTITION BY date, service, gare_depart, gare_arrivee ORDER BY _loaded_at, _source_file, _row_hash)
