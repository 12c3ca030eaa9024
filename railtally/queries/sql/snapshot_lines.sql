-- The header (line 1) and the records of each file that consists of nothing but fields and separators.
WITH texts AS (
    SELECT dataset_id, file_name,
        replace(regexp_replace(content, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)) || chr(10) AS text,
        regexp_extract_all(text, '("([^"]|"")*"|[^";\n][^;\n]*)?[;\n]') AS tokens
    FROM snapshot_files
), tokens AS (
    SELECT dataset_id, file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM texts WHERE list_sum([strlen(each) FOR each IN tokens]) = strlen(text)
), fields AS (
    SELECT *, nullif(IF(starts_with(token, '"'), replace(token[2:-3], '""', '"'), token[:-2]), '') AS value,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY dataset_id, file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS breaks_before
    FROM tokens
)
SELECT dataset_id, file_name, list(value ORDER BY place) AS fields,
    row_number() OVER (PARTITION BY dataset_id, file_name ORDER BY breaks_before) AS line
FROM fields
GROUP BY dataset_id, file_name, breaks_before
HAVING sum(strlen(token)) > 1
