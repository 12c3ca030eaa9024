-- uses: stage_route_monthly, calendar_labels
SELECT first_day::DATE AS month_start, year(first_day) AS year, month_number::BIGINT AS month,
    left(first_day::VARCHAR, 7) AS year_month, month_name_fr, quarter, season, disruption,
    IF(disruption IS NULL, 0, 1) AS is_disrupted
FROM range(
    (SELECT min(month_start) FROM stage_route_monthly),
    (SELECT max(month_start) + 1 FROM stage_route_monthly),
    INTERVAL 1 MONTH
) AS calendar(first_day)
JOIN calendar_labels ON month_number = month(first_day)
LEFT JOIN disrupted_months ON disrupted_months.month_start = first_day
