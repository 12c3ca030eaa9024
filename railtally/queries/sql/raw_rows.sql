-- The six raw tables as one, with the month that each row's date names.
SELECT *,
    IF(regexp_full_match(date, '\d{4}-(0?[1-9]|1[0-2])'), try_cast(date || '-01' AS DATE), NULL) AS month_start
FROM (
    SELECT 'route_monthly' AS table_name, * FROM route_monthly
    UNION ALL BY NAME SELECT 'region_monthly' AS table_name, * FROM region_monthly
    UNION ALL BY NAME SELECT 'line_monthly' AS table_name, * FROM line_monthly
    UNION ALL BY NAME SELECT 'intercity_monthly' AS table_name, * FROM intercity_monthly
    UNION ALL BY NAME SELECT 'axis_monthly' AS table_name, * FROM axis_monthly
    UNION ALL BY NAME SELECT 'national_monthly' AS table_name, * FROM national_monthly
)
