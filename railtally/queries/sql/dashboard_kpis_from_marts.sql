-- uses: kept_rows
WITH placed AS (
    SELECT *, {
        service: service,
        route_pair: least(origin_station, destination_station) || ' ↔ ' || greatest(origin_station, destination_station),
        year: year(month_start),
        is_disrupted: (disruption IS NOT NULL)::INT
    } AS cell
    FROM kept_rows LEFT JOIN disrupted_months USING (month_start)
    WHERE service IS NOT NULL
),
sums AS (
    SELECT cell, 'est_cause_share' AS kpi, cause_key, cause_label_fr,
        sum(share / 100 * trains_late_arrival) AS numerator, sum(numerator) OVER (PARTITION BY cell) AS denominator
    FROM (UNPIVOT placed ON COLUMNS('^cause_.*_pct$') INTO NAME source_column VALUE share)
    JOIN delay_causes USING (source_column)
    WHERE trains_late_arrival IS NOT NULL
    GROUP BY cell, cause_key, cause_label_fr
    UNION ALL
    SELECT cell, 'punctuality_rate', NULL, NULL, sum(trains_ran) - sum(trains_late_arrival), sum(trains_ran)
    FROM placed
    GROUP BY cell
    UNION ALL
    SELECT cell, kpi, NULL, NULL, sum(above) FILTER (below IS NOT NULL), sum(below) FILTER (above IS NOT NULL)
    FROM placed, (VALUES
        ('avg_delay_all_arrival', avg_delay_all_arrival * trains_ran, trains_ran),
        ('avg_delay_late_arrival', avg_delay_late_arrival * trains_late_arrival, trains_late_arrival),
        ('avg_journey_minutes', avg_journey_minutes * trains_ran, trains_ran),
        ('cancellation_rate', IF(trains_ran IS NULL, NULL, trains_cancelled), trains_planned),
        ('late_departure_rate', trains_late_departure, trains_ran),
        ('late_15_rate', trains_late_15, trains_ran),
        ('late_30_rate', trains_late_30, trains_ran),
        ('late_60_rate', trains_late_60, trains_ran)
    ) AS ratios(kpi, above, below)
    GROUP BY cell, kpi
)
SELECT cell.*, * EXCLUDE (cell), numerator / nullif(denominator, 0) AS value FROM sums
