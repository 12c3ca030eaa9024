-- uses: dq_service_overlap
SELECT date, gare_depart, gare_arrivee,
    count(DISTINCT international_row) AS international_rows, count(DISTINCT national_row) AS national_rows
FROM dq_service_overlap
GROUP BY ALL
