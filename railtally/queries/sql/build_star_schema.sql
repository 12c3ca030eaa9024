-- uses: staging_test_report, mart_test_report
WITH marts(mart, row_count, sources) AS (
    SELECT 'fact_punctuality', count(*), ['stage_route_monthly', 'route_history'] FROM fact_punctuality
    UNION ALL SELECT 'fact_delay_cause', count(*),
        ['stage_route_monthly', 'route_history', 'delay_causes_long', 'delay_causes'] FROM fact_delay_cause
    UNION ALL SELECT 'dim_route', count(*), ['stage_route_monthly', 'route_history', 'foreign_stations'] FROM dim_route
    UNION ALL SELECT 'dim_date', count(*), ['stage_route_monthly', 'disrupted_months'] FROM dim_date
    UNION ALL SELECT 'dim_delay_cause', count(*), ['delay_causes'] FROM delay_causes
)
SELECT mart, row_count, count(model) AS failed_tests, count(model) = 0 AS released
FROM marts
LEFT JOIN (FROM staging_test_report UNION ALL FROM mart_test_report)
    ON status = 'error' AND (model = mart OR list_contains(sources, model))
GROUP BY ALL
