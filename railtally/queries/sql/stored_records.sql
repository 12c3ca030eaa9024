-- The payload of each stored raw row as a list.
SELECT 'route_monthly' AS table_name, [*COLUMNS('^[a-z]')] AS record FROM route_monthly
UNION ALL SELECT 'region_monthly', [*COLUMNS('^[a-z]')] FROM region_monthly
UNION ALL SELECT 'line_monthly', [*COLUMNS('^[a-z]')] FROM line_monthly
UNION ALL SELECT 'intercity_monthly', [*COLUMNS('^[a-z]')] FROM intercity_monthly
UNION ALL SELECT 'axis_monthly', [*COLUMNS('^[a-z]')] FROM axis_monthly
UNION ALL SELECT 'national_monthly', [*COLUMNS('^[a-z]')] FROM national_monthly
