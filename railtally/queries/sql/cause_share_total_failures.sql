-- uses: fact_delay_cause
SELECT * FROM (SELECT punctuality_key, sum(cause_share_pct) AS total FROM fact_delay_cause GROUP BY ALL)
WHERE NOT (total >= 99.499999999 AND total <= 100.500000001)
