WITH fetched AS ${raw_window_after_load},
restated AS (
    SELECT * FROM ${staged_rows}
    UNION ALL BY NAME
    FROM stage_quakes WHERE dt IS NULL OR dt < '2024-02-27' OR dt >= '2024-03-14 00:00:01'
),
cleaned AS (
    SELECT dt, region, place,
        if(isfinite(magnitude), magnitude, NULL) AS magnitude,
        if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(longitude), longitude, NULL) AS longitude,
        if(isfinite(depth), depth, NULL) AS depth
    FROM restated
)
SELECT *, ${marker_color} AS color
FROM cleaned
ORDER BY dt DESC NULLS FIRST, magnitude, depth, latitude, longitude, region, place
LIMIT 500
