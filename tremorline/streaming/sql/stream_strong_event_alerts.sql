WITH judged AS (
    SELECT *,
        (isfinite(magnitude) AND magnitude >= 4 AND status IS DISTINCT FROM 'deleted') IS TRUE
            AS strong,
        NOT arg_min(strong, age_rank) OVER (PARTITION BY event_id) AS retracted
    FROM ${flat_deliveries}
)
SELECT event_id, delivery_id, received_at AS alerted_at, magnitude, place,
    try(epoch_us(received_at) // 1000 - time) AS delay_ms,
    retracted
FROM judged
WHERE strong
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, delivery_id) = 1
