SELECT
    count(*) AS total,
    avg(magnitude) FILTER (isfinite(magnitude)) AS avg_magnitude,
    max(magnitude) FILTER (isfinite(magnitude)) AS max_magnitude,
    min(dt) AS earliest,
    max(dt) AS latest,
    count(DISTINCT region) AS region_count
FROM stage_quakes
