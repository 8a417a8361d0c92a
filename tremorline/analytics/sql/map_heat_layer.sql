SELECT
    floor(4 * longitude)::INT AS cell_x,
    floor(4 * latitude)::INT AS cell_y,
    count(*) AS points,
    sum(magnitude) AS weight,
    max(magnitude) AS max_magnitude,
    CASE WHEN max(weight) OVER () > 0 THEN weight / max(weight) OVER () END AS intensity
FROM stage_quakes
WHERE isfinite(magnitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY cell_x, cell_y
