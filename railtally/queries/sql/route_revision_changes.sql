SELECT _row_hash, lag(_row_hash) OVER versions AS previous_row_hash, row_number() OVER versions::INT AS version_no,
    column_name, lag(new_value) OVER versions AS old_value, new_value
FROM route_monthly
UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS('^(duree|nb|retard|prct|commentaires)_')))
WINDOW versions AS (
    PARTITION BY date, service, gare_depart, gare_arrivee, column_name ORDER BY _loaded_at, _source_file, _row_hash
)
QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
