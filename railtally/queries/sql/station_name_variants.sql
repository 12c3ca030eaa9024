-- uses: raw_rows
WITH spellings AS (
    SELECT spelling, count(*) AS mentions, [upper(word) FOR word IN split(spelling, ' ') IF word <> ''] AS words
    FROM (UNPIVOT raw_rows ON gare_depart, gare_arrivee, depart, arrivee INTO NAME side VALUE spelling)
    GROUP BY spelling
), usual AS (
    SELECT DISTINCT ON (words) words, spelling AS usual_spelling, mentions AS usual_mentions
    FROM spellings ORDER BY mentions DESC, spelling
)
SELECT * EXCLUDE (words) FROM spellings JOIN usual USING (words) WHERE spelling <> usual_spelling
