-- Of the kept rows, only the share totals can fail a test, and only if the cause lookup misses or repeats a share.
-- uses: kept_rows
WITH cause_totals AS (
    SELECT count(*) AS causes, sum(share) AS total
    FROM (UNPIVOT kept_rows ON COLUMNS('^cause_.*_pct$') INTO NAME source_column VALUE share)
    JOIN delay_causes USING (source_column)
    WHERE service IS NOT NULL
    GROUP BY _row_hash
),
marts(mart, row_count, released) AS (
    SELECT 'fact_punctuality', count(service), true FROM kept_rows
    UNION ALL
    SELECT 'fact_delay_cause', coalesce(sum(causes), 0), count(*) FILTER (abs(total - 100) > 0.5) <= 5 FROM cause_totals
    UNION ALL
    SELECT 'dim_route', count(DISTINCT (service, origin_station, destination_station)), true FROM kept_rows
    UNION ALL
    SELECT 'dim_date', coalesce(date_diff('month', min(month_start), max(month_start)) + 1, 0), true FROM kept_rows
    UNION ALL
    SELECT 'dim_delay_cause', count(*), true FROM delay_causes
)
SELECT mart, row_count::BIGINT AS row_count, (NOT released)::BIGINT AS failed_tests, released,
    (SELECT count(*) FROM kept_rows) AS rows_kept,
    (SELECT count(*) FROM staged_rows ANTI JOIN kept_rows USING (_row_hash)) AS rows_set_aside
FROM marts
