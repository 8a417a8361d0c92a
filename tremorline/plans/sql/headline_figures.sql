-- The dashboard's headline figures for the rows in `shown`.
WITH peak AS (
    SELECT dt::DATE AS day, count(*) AS n FROM shown WHERE dt IS NOT NULL
    GROUP BY 1 ORDER BY n DESC, day LIMIT 1
),
leaders AS (
    SELECT region, count(*) AS n FROM shown WHERE region IS NOT NULL
    GROUP BY 1 ORDER BY n DESC, region LIMIT 3
),
line AS (
    SELECT
        regr_slope(magnitude, depth) AS slope,
        regr_intercept(magnitude, depth) AS intercept,
        if(min(magnitude) < max(magnitude), regr_r2(magnitude, depth), NULL) AS r_squared
    FROM shown
    WHERE isfinite(depth) AND isfinite(magnitude)
    HAVING min(depth) < max(depth)
)
SELECT
    count(*) AS total,
    avg(magnitude) FILTER (isfinite(magnitude)) AS avg_magnitude,
    median(magnitude) FILTER (isfinite(magnitude)) AS median_magnitude,
    min(magnitude) FILTER (isfinite(magnitude)) AS min_magnitude,
    max(magnitude) FILTER (isfinite(magnitude)) AS max_magnitude,
    avg(depth) FILTER (isfinite(depth)) AS avg_depth,
    median(latitude) FILTER (isfinite(latitude)) AS center_latitude,
    median(longitude) FILTER (isfinite(longitude)) AS center_longitude,
    min(dt)::DATE AS first_date,
    max(dt)::DATE AS last_date,
    (SELECT day FROM peak) AS peak_date,
    (SELECT n FROM peak) AS peak_count,
    (SELECT string_agg(region, ', ' ORDER BY n DESC, region) FROM leaders) AS top_regions,
    (SELECT slope FROM line) AS slope,
    (SELECT intercept FROM line) AS intercept,
    (SELECT r_squared FROM line) AS r_squared
FROM shown
