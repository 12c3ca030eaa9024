-- uses: route_numbers
SELECT table_name, IF(share_total < 0.01, 'causes_absent', 'causes_bad_total') AS check_name,
    _row_hash, date, service, gare_depart, gare_arrivee, share_total
FROM (
    SELECT *, list_reduce([*COLUMNS('^n_prct_')], lambda so_far, share: so_far + share) AS share_total
    FROM route_numbers
)
WHERE IF(share_total < 0.01, n_nb_train_retard_arrivee > 0, abs(share_total - 100) >= 0.5)
