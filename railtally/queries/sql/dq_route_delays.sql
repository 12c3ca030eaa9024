-- uses: route_numbers
SELECT table_name, check_name, _row_hash, date, service, gare_depart, gare_arrivee
FROM (
    SELECT *,
        least(n_retard_moyen_depart, n_retard_moyen_arrivee) < 0 AS negative_late_delay,
        n_retard_moyen_tous_trains_arrivee < 0 AS negative_all_delay,
        retard_moyen_trains_retard_sup15 = retard_moyen_tous_trains_arrivee AS mirrored_column
    FROM route_numbers
) UNPIVOT (fails FOR check_name IN (negative_late_delay, negative_all_delay, mirrored_column))
WHERE fails
