SELECT DISTINCT ON (date, service, gare_depart, gare_arrivee) *
FROM route_monthly
ORDER BY _loaded_at DESC, _source_file DESC, _row_hash DESC
