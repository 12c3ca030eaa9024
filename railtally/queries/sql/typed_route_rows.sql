-- uses: route_numbers
SELECT _row_hash, month_start, service,
    trim(gare_depart, ' ') AS origin_station,
    trim(gare_arrivee, ' ') AS destination_station,
    n_duree_moyenne AS avg_journey_minutes,
    try_cast(round(n_nb_train_prevu) AS INT) AS trains_planned,
    try_cast(round(n_nb_annulation) AS INT) AS trains_cancelled,
    try_cast(round(n_nb_train_depart_retard) AS INT) AS trains_late_departure,
    try_cast(round(n_nb_train_retard_arrivee) AS INT) AS trains_late_arrival,
    try_cast(round(n_nb_train_retard_sup_15) AS INT) AS trains_late_15,
    try_cast(round(n_nb_train_retard_sup_30) AS INT) AS trains_late_30,
    try_cast(round(n_nb_train_retard_sup_60) AS INT) AS trains_late_60,
    n_retard_moyen_depart AS avg_delay_late_departure,
    n_retard_moyen_tous_trains_depart AS avg_delay_all_departure,
    n_retard_moyen_arrivee AS avg_delay_late_arrival,
    n_retard_moyen_tous_trains_arrivee AS avg_delay_all_arrival,
    n_prct_cause_externe AS cause_external_pct,
    n_prct_cause_infra AS cause_infrastructure_pct,
    n_prct_cause_gestion_trafic AS cause_traffic_management_pct,
    n_prct_cause_materiel_roulant AS cause_rolling_stock_pct,
    n_prct_cause_gestion_gare AS cause_station_management_pct,
    n_prct_cause_prise_en_charge_voyageurs AS cause_passenger_handling_pct,
    nullif(trim(commentaires_retard_arrivee, ' '), '') AS arrival_comment
FROM route_numbers
WHERE date IS NULL OR month_start IS NOT NULL
