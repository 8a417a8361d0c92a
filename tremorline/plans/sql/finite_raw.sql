-- The raw table with null in place of NaN and the infinities.
SELECT * REPLACE (
    if(isfinite(magnitude), magnitude, NULL) AS magnitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(depth), depth, NULL) AS depth
)
FROM raw_quakes
