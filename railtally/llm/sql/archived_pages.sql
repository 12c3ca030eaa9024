SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    IF(original < page_id, 'revisit', 'response') AS record_type,
    IF(original < page_id, original, NULL) AS refers_to
FROM (
    SELECT *, IF(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), NULL) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
