SELECT
    region,
    count(*) AS row_count,
    avg(magnitude) FILTER (isfinite(magnitude)) AS avg_magnitude,
    max(magnitude) FILTER (isfinite(magnitude)) AS max_magnitude,
    min(dt) AS earliest,
    max(dt) AS latest
FROM stage_quakes
WHERE region IS NOT NULL
GROUP BY region
