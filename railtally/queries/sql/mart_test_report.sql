-- uses: fact_punctuality, cause_share_total_failures, dim_route, dim_date
WITH keys AS (
    SELECT 'fact_punctuality' AS model, 'punctuality_key' AS subject, list(punctuality_key) AS found
    FROM fact_punctuality
    UNION ALL SELECT 'dim_route', 'route_key', list(route_key) FROM dim_route
    UNION ALL SELECT 'dim_date', 'month_start', list(month_start::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_delay_cause', 'cause_key', list(cause_key) FROM delay_causes
), on_fact(test, subject, failures) AS (
    SELECT 'not_null', 'month_start', count(*) - count(month_start) FROM fact_punctuality
    UNION ALL SELECT 'not_null', 'route_key', count(*) - count(route_key) FROM fact_punctuality
    UNION ALL SELECT 'not_null', 'trains_planned', count(*) - count(trains_planned) FROM fact_punctuality
    UNION ALL SELECT 'relationships', 'month_start', count(*)
        FROM fact_punctuality ANTI JOIN dim_date USING (month_start) WHERE month_start IS NOT NULL
    UNION ALL SELECT 'relationships', 'route_key', count(route_key)
        FROM fact_punctuality ANTI JOIN dim_route USING (route_key)
    UNION ALL SELECT 'accepted_range', 'trains_planned', count(*) FROM fact_punctuality WHERE trains_planned < 0
    UNION ALL SELECT 'accepted_range', 'trains_on_time', count(*) FROM fact_punctuality WHERE trains_on_time < 0
), on_causes(test, subject, failures) AS (
    SELECT 'unique_combination', '*', count(*)
    FROM (SELECT 1 FROM fact_delay_cause GROUP BY punctuality_key, cause_key HAVING count(*) > 1)
    UNION ALL SELECT 'not_null', 'punctuality_key', count(*) - count(punctuality_key) FROM fact_delay_cause
    UNION ALL SELECT 'not_null', 'cause_key', count(*) - count(cause_key) FROM fact_delay_cause
    UNION ALL SELECT 'relationships', 'punctuality_key', count(punctuality_key)
        FROM fact_delay_cause ANTI JOIN fact_punctuality USING (punctuality_key)
    UNION ALL SELECT 'relationships', 'cause_key', count(cause_key)
        FROM fact_delay_cause ANTI JOIN delay_causes USING (cause_key)
    UNION ALL SELECT 'accepted_range', 'cause_share_pct', count(*) FROM fact_delay_cause
        WHERE cause_share_pct < 0 OR cause_share_pct > 100
    UNION ALL SELECT 'shares_total', '*', count(*) FROM cause_share_total_failures
), counted(model, test, subject, failures) AS (
    SELECT 'fact_punctuality', * FROM on_fact
    UNION ALL SELECT 'fact_delay_cause', * FROM on_causes
    UNION ALL SELECT 'dim_route', 'accepted_values', 'service', count(DISTINCT service) FROM dim_route
        WHERE service NOT IN ('National', 'International')
    UNION ALL SELECT model, 'not_null', subject, ifnull(len(found) - list_count(found), 0) FROM keys
    UNION ALL SELECT model, 'unique', subject,
        ifnull(len([copies FOR copies IN map_values(list_histogram(found)) IF copies > 1]), 0) FROM keys
)
SELECT *,
    CASE WHEN failures = 0 THEN 'pass' WHEN test = 'shares_total' AND failures <= 5 THEN 'warn' ELSE 'error' END
        AS status
FROM counted
