-- uses: current_rate_rows, resolve_name_changes
SELECT ifnull(canonical_name, name) AS region, year(month_start) AS year, count(DISTINCT name) AS source_names,
    count(DISTINCT month_start) AS months, sum(ran)::BIGINT AS trains_ran, sum(rate * ran) / sum(ran) AS regularity_pct
FROM (
    SELECT trim(region, ' ') AS name, month_start, n_taux_de_regularite AS rate,
        try_cast(round(n_nombre_de_trains_ayant_circule) AS INT) AS ran
    FROM current_rate_rows WHERE region IS NOT NULL
)
LEFT JOIN resolve_name_changes ON kind = 'region' AND old_name = name
WHERE ran > 0 AND rate BETWEEN 0 AND 100
GROUP BY ALL
