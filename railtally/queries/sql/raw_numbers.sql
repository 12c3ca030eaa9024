-- Raw rows with each numeric column also read as a double, under the name n_<column>.
-- uses: raw_rows
SELECT *,
    try_cast(regexp_extract(
        COLUMNS('^(duree_|nb_|retard_|prct_|nombre_|taux_|regularite_|ponctualite_).*'),
        '(?i)^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity|inf))[[:space:]]*$',
        1
    ) AS DOUBLE) AS "n_\0"
FROM raw_rows
