-- uses: cause_shares
SELECT month_start, service, origin_station, destination_station, cause_key, cause_share_pct, trains_late_arrival
FROM cause_shares
