SELECT
    floor(depth / 10)::INT AS depth_bin,
    floor(magnitude * 2)::INT AS magnitude_bin,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY depth_bin) AS share_of_depth
FROM stage_quakes
WHERE isfinite(depth) AND isfinite(magnitude)
    AND depth BETWEEN -10 AND 800 AND magnitude BETWEEN -5 AND 10
GROUP BY depth_bin, magnitude_bin
