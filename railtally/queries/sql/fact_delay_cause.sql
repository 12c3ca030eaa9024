-- uses: cause_shares
SELECT punctuality_key, cause_key, cause_share_pct, est_late_trains FROM cause_shares WHERE has_route
