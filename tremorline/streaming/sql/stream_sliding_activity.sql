WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, dt) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ${timed_deliveries}
)
SELECT
    coalesce(properties.net, 'unknown') AS net,
    window_start,
    count(DISTINCT delivery_id) AS deliveries,
    count(DISTINCT event_id) AS events,
    max(magnitude) AS max_magnitude
FROM windowed
GROUP BY ALL
