-- What the archives say of each page: a repeated payload of 100 bytes or more is a revisit.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        strlen(payload) >= 100 AND page_id > first_id AS is_revisit
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM payloads
