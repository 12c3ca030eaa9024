-- uses: raw_rows
WITH checks(table_name, check_name, only_line) AS (VALUES
    ('route_monthly', 'missing_months', NULL),
    ('line_monthly', 'missing_months', NULL),
    ('line_monthly', 'missing_months_line_u', 'U')
), spans AS (
    SELECT table_name, check_name,
        [left(day::VARCHAR, 7) FOR day IN range(min(month_start), max(month_start) + 1, INTERVAL 1 MONTH)] AS months,
        ifnull(list(DISTINCT date) FILTER (only_line IS NULL OR ligne = only_line), []) AS filled
    FROM checks JOIN raw_rows USING (table_name)
    WHERE month_start IS NOT NULL AND length(date) = 7
    GROUP BY table_name, check_name
)
SELECT table_name, check_name, unnest([m FOR m IN months IF NOT list_contains(filled, m)]) AS missing_month FROM spans
