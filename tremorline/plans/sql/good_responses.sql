-- The responses that are well-formed JSON objects with status 200.
SELECT *
FROM (
    SELECT response_id, run_date, page_id,
        CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM feed_responses
)
WHERE json_type(document) = 'OBJECT'
