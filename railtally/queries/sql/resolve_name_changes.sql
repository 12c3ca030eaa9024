WITH RECURSIVE entries AS (
    SELECT DISTINCT ON (kind, old_name) kind, old_name, new_name FROM name_changes
    WHERE kind IS NOT NULL AND old_name <> new_name
    ORDER BY changed_on DESC NULLS LAST, new_name DESC
), walks AS (
    SELECT kind, old_name AS start, new_name AS reached, [old_name] AS passed FROM entries
    UNION ALL
    SELECT walks.kind, start, new_name, list_append(passed, reached)
    FROM walks JOIN entries ON entries.kind = walks.kind AND old_name = reached
    WHERE NOT list_contains(passed, reached)
), ends AS (FROM walks ANTI JOIN entries ON entries.kind = walks.kind AND old_name = reached)
SELECT entries.kind, old_name, ifnull(reached, old_name) AS canonical_name, len(passed)::INT AS hops
FROM entries LEFT JOIN ends ON ends.kind = entries.kind AND start = old_name
