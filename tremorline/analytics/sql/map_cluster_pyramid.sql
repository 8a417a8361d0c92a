WITH markers AS (
    SELECT *, unnest(range(3, 11))::INT AS zoom,
        radians(least(greatest(latitude, -85.05), 85.05)) AS p
    FROM stage_quakes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
placed AS (
    SELECT *,
        2 ** zoom AS n,
        floor(n * (longitude + 180) / 360) AS x,
        floor(n * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2) AS y
    FROM markers
)
SELECT
    zoom,
    least(greatest(x, 0), n - 1)::INT AS tile_x,
    least(greatest(y, 0), n - 1)::INT AS tile_y,
    count(*) AS markers,
    avg(latitude) AS center_latitude,
    avg(longitude) AS center_longitude,
    max(magnitude) FILTER (isfinite(magnitude)) AS max_magnitude
FROM placed
GROUP BY ALL
