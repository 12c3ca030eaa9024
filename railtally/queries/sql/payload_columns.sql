-- The payload columns of each raw table, in order.
SELECT table_name, list(column_name ORDER BY ordinal_position) AS payload
FROM information_schema.columns
WHERE NOT starts_with(column_name, '_') AND table_name IN (
    'route_monthly', 'region_monthly', 'line_monthly', 'intercity_monthly', 'axis_monthly', 'national_monthly'
)
GROUP BY ALL
