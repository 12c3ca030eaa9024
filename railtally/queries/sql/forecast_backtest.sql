-- uses: scored_observations
SELECT service, month_start, count(*) AS routes, sum(ran)::BIGINT AS trains_ran,
    sum(ran * abs(forecast - actual)) / sum(ran) AS mean_abs_error, sum(ran * (forecast - actual)) / sum(ran) AS bias
FROM scored_observations
GROUP BY ALL
