SELECT id, dt, latitude, longitude,
    if(isfinite(magnitude), magnitude, NULL) AS magnitude,
    ${marker_color} AS color
FROM stage_quakes
WHERE dt IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
ORDER BY dt DESC, id DESC
LIMIT 500
