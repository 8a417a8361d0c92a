SELECT event_id, delivery_id, time, place, magnitude, status, longitude, latitude, depth
FROM ${flat_deliveries}
WHERE age_rank = 1 AND status IS DISTINCT FROM 'deleted'
