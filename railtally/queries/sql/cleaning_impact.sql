-- uses: staged_rows
WITH known_before AS (
    UNPIVOT (SELECT _row_hash, COLUMNS('^(trains|avg|cause)_')::DOUBLE FROM typed_route_rows)
    ON COLUMNS(* EXCLUDE _row_hash)
), known_after AS (
    UNPIVOT (SELECT _row_hash, COLUMNS('^(trains|avg|cause)_')::DOUBLE FROM staged_rows)
    ON COLUMNS(* EXCLUDE _row_hash)
), blanked AS (
    FROM known_before SEMI JOIN staged_rows USING (_row_hash) ANTI JOIN known_after USING (_row_hash, name)
), rules(rule, columns) AS (VALUES
    ('negative_count', 'trains_\D+'),
    ('buckets_not_nested', 'trains_late_\d+'),
    ('negative_late_average', 'avg_delay_late_.*'),
    ('implausible_all_average', 'avg_delay_all_arrival'),
    ('empty_shares', 'cause_.*')
)
SELECT rule, count(DISTINCT _row_hash) AS rows_affected
FROM rules LEFT JOIN blanked ON regexp_full_match(name, columns) GROUP BY ALL
UNION ALL SELECT 'superseded_version', count(*) FROM route_monthly ANTI JOIN latest_route_versions USING (_row_hash)
UNION ALL SELECT 'invalid_month', count(*) FROM latest_route_versions ANTI JOIN typed_route_rows USING (_row_hash)
UNION ALL SELECT 'cancelled_over_planned', count(*) FROM typed_route_rows SEMI JOIN staged_rows USING (_row_hash)
    WHERE trains_cancelled > trains_planned
