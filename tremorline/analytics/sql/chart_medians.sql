SELECT
    avg(magnitude) FILTER (isfinite(magnitude)) AS mean_magnitude,
    median(magnitude) FILTER (isfinite(magnitude)) AS median_magnitude,
    median(latitude) FILTER (isfinite(latitude)) AS center_latitude,
    median(longitude) FILTER (isfinite(longitude)) AS center_longitude
FROM stage_quakes
