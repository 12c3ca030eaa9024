-- Each staged row with each of its known shares and that share's lookup row.
-- uses: keyed_rows
SELECT *, trains_late_arrival * (cause_share_pct / 100) AS est_late_trains
FROM (UNPIVOT keyed_rows ON COLUMNS('^cause_.*_pct$') INTO NAME share_name VALUE cause_share_pct)
JOIN delay_causes ON source_column = share_name
