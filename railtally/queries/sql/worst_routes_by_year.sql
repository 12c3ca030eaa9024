-- uses: route_panel
SELECT service, year,
    row_number() OVER (PARTITION BY service, year ORDER BY punctuality_rate, origin_station, destination_station)::INT
        AS position,
    origin_station, destination_station, ran AS trains_ran, late AS trains_late_arrival, punctuality_rate
FROM (
    SELECT service, year, origin_station, destination_station,
        sum(trains_ran)::BIGINT AS ran, sum(trains_late_arrival)::BIGINT AS late, 1 - late / ran AS punctuality_rate
    FROM route_panel
    GROUP BY service, year, origin_station, destination_station
    HAVING ran >= 100 AND late IS NOT NULL
)
QUALIFY position <= 10
