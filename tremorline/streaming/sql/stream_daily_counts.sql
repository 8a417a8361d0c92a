SELECT
    dt::DATE AS event_date,
    count(DISTINCT event_id) FILTER (received_at <= dt + INTERVAL 360 HOUR) AS events,
    count(DISTINCT event_id) - events AS late_events,
    max(magnitude) FILTER (received_at <= dt + INTERVAL 360 HOUR) AS max_magnitude
FROM ${timed_deliveries}
GROUP BY 1
