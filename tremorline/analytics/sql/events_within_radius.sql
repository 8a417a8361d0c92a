WITH sites (site, latitude, longitude) AS (
    VALUES ('vents', 31.6::DOUBLE, -47.4::DOUBLE), ('dateline', -19, 180), ('north', 81, -92)
)
SELECT site, id, dt, magnitude, ${distance_km} AS distance_km
FROM sites AS a
JOIN ${distinct_events} AS b ON ${distance_km} <= 300
