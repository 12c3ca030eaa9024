-- uses: route_numbers, payload_columns
WITH texts AS (
    SELECT name, count(*) AS present
    FROM (UNPIVOT route_monthly ON COLUMNS('^(duree|nb|retard|prct)_')) GROUP BY ALL
), numbers AS (
    SELECT name[3:] AS name, count(*) AS readable, count(*) FILTER (isfinite(value)) AS finite,
        min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
    FROM (UNPIVOT route_numbers ON COLUMNS('^n_')) GROUP BY ALL
)
SELECT name AS column_name,
    (SELECT count(*) FROM route_monthly) - ifnull(present, 0) AS null_count,
    ifnull(present, 0) - ifnull(readable, 0) AS unreadable_count,
    ifnull(readable - finite, 0) AS not_finite_count,
    ifnull(finite, 0) AS finite_count,
    min_value, max_value
FROM (SELECT unnest(payload) AS name FROM payload_columns WHERE table_name = 'route_monthly')
LEFT JOIN texts USING (name)
LEFT JOIN numbers USING (name)
WHERE regexp_matches(name, '^(duree|nb|retard|prct)_')
