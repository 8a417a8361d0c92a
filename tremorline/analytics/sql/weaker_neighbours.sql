-- Each event of magnitude 4 or more, with every weaker one within 50 km and a week either way.
WITH quakes AS ${distinct_events}
SELECT a.id AS shock_id, a.dt AS shock_dt, a.magnitude AS shock_magnitude, b.id, b.magnitude,
    (epoch_us(b.dt) - epoch_us(a.dt)) / 86400e6 AS delay_days
FROM quakes AS a
JOIN quakes AS b ON b.dt BETWEEN a.dt - INTERVAL 7 DAY AND a.dt + INTERVAL 7 DAY
WHERE a.magnitude >= 4 AND b.magnitude < a.magnitude AND ${distance_km} <= 50
