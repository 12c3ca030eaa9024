-- uses: route_numbers
SELECT table_name, check_name, _row_hash, date, service, gare_depart, gare_arrivee
FROM (
    SELECT *,
        n_nb_annulation > n_nb_train_prevu AS cancelled_over_planned,
        n_nb_train_prevu = 0 AS zero_planned,
        least(*COLUMNS('^n_nb_')) < 0 AS negative_count,
        n_nb_train_retard_sup_30 NOT BETWEEN n_nb_train_retard_sup_60 AND n_nb_train_retard_sup_15 AS buckets_not_nested
    FROM route_numbers
) UNPIVOT (fails FOR check_name IN (cancelled_over_planned, zero_planned, negative_count, buckets_not_nested))
WHERE fails
