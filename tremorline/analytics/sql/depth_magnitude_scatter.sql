SELECT id, depth, magnitude,
    magnitude * 20 AS marker_size,
    min(depth) OVER () AS depth_min,
    max(depth) OVER () AS depth_max,
    if(depth_min = depth_max, 0, (depth - depth_min) / (depth_max - depth_min)) AS color_position
FROM stage_quakes
WHERE isfinite(depth) AND isfinite(magnitude)
