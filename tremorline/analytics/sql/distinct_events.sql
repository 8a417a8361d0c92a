-- The latest report of each time and position, among those that also have a magnitude.
SELECT
    id, dt, magnitude, latitude, longitude,
    if(isfinite(depth), depth, NULL) AS depth,
    dt::DATE AS event_date,
    CASE
        WHEN contains(place, ',')
        THEN regexp_replace(split_part(place, ',', -1), ${padding_pattern}, '', 'g')
        ELSE 'Unknown'
    END AS area
FROM stage_quakes
WHERE dt IS NOT NULL AND isfinite(magnitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY id = max(id) OVER (PARTITION BY dt, latitude, longitude)
