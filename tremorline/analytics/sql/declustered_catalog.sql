WITH quakes AS ${distinct_events}
SELECT id, dt, magnitude, latitude, longitude
FROM quakes AS b
WHERE NOT EXISTS (
    FROM quakes AS a
    WHERE a.magnitude BETWEEN 5 AND 10 AND b.magnitude < a.magnitude AND b.dt > a.dt
        AND ${distance_km} <= 10 ** (0.1238 * a.magnitude + 0.983)
        AND (epoch_us(b.dt) - epoch_us(a.dt)) / 86400e6 <= 10 ** if(
            a.magnitude < 6.5, 0.5409 * a.magnitude - 0.547, 0.032 * a.magnitude + 2.7389
        )
)
