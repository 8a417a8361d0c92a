WITH deliveries AS ${flat_deliveries},
earlier AS (
    SELECT * FROM deliveries
    WHERE received_at < TIMESTAMP '2024-03-01'
    QUALIFY age_rank = min(age_rank) OVER (PARTITION BY event_id)
        AND status IS DISTINCT FROM 'deleted'
)
SELECT
    event_id,
    CASE
        WHEN earlier.delivery_id IS NULL THEN 'insert'
        WHEN newest.status = 'deleted' THEN 'delete'
        WHEN newest.delivery_id <> earlier.delivery_id THEN 'update'
        ELSE 'keep'
    END AS action,
    newest.delivery_id, newest.time, newest.place, newest.magnitude
FROM deliveries AS newest
LEFT JOIN earlier USING (event_id)
WHERE newest.age_rank = 1
    AND (earlier.delivery_id IS NOT NULL OR newest.status IS DISTINCT FROM 'deleted')
