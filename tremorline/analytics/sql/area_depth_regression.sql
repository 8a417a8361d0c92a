SELECT
    area,
    count(*) AS n,
    median(depth) AS median_depth,
    median(magnitude) AS median_magnitude,
    if(min(depth) < max(depth), regr_slope(magnitude, depth), NULL) AS slope,
    if(min(depth) < max(depth), regr_intercept(magnitude, depth), NULL) AS intercept,
    if(slope IS NOT NULL AND min(magnitude) < max(magnitude), corr(magnitude, depth) ** 2, NULL)
        AS r_squared
FROM ${distinct_events}
WHERE depth IS NOT NULL
GROUP BY area
HAVING count(*) >= 10
