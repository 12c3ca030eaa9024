-- uses: append_new_route_rows, latest_route_versions
SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'unchanged' WHEN bool_and(is_new) OVER same_key THEN 'inserted' ELSE 'updated' END
        AS action
FROM (
    SELECT *, true AS is_new FROM append_new_route_rows
    UNION ALL SELECT * EXCLUDE (_load_id, _loaded_at), false FROM latest_route_versions
)
WINDOW same_key AS (PARTITION BY date, service, gare_depart, gare_arrivee)
QUALIFY row_number() OVER (same_key ORDER BY is_new DESC, _source_file DESC, _row_hash DESC) = 1
