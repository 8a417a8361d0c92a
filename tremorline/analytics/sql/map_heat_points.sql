SELECT latitude, longitude, magnitude AS weight
FROM stage_quakes
WHERE isfinite(magnitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
