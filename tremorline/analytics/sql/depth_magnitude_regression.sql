WITH points AS (FROM stage_quakes WHERE isfinite(depth) AND isfinite(magnitude)),
fit AS (
    SELECT
        count(*) AS n,
        min(depth) AS depth_min,
        max(depth) AS depth_max,
        if(depth_min < depth_max, regr_slope(magnitude, depth), NULL) AS slope,
        if(depth_min < depth_max, regr_intercept(magnitude, depth), NULL) AS intercept,
        if(
            depth_min < depth_max AND min(magnitude) < max(magnitude),
            corr(magnitude, depth) ** 2,
            NULL
        ) AS r_squared,
        regr_sxx(magnitude, depth) AS spread
    FROM points
)
SELECT n, slope, intercept, r_squared,
    CASE WHEN n > 2 THEN sqrt(
        (SELECT sum((magnitude - intercept - slope * depth) ** 2) FROM points) / (n - 2) / spread
    ) END AS slope_std_err,
    depth_min, depth_max,
    intercept + slope * depth_min AS line_start,
    intercept + slope * depth_max AS line_end
FROM fit
