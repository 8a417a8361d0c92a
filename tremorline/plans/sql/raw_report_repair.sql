WITH bounded AS (
    SELECT *, epoch_ms(${snapshot_date}) AS closes, closes - 15 * 86400000::BIGINT AS opens,
        time::HUGEINT * 1000 AS from_seconds,
        time // 1000 - (time % 1000 < 0)::INT AS from_micros
    FROM raw_quakes
),
judged AS (
    SELECT *,
        CASE
            WHEN time BETWEEN opens AND closes THEN NULL
            WHEN from_seconds BETWEEN opens AND closes THEN from_seconds
            WHEN from_micros BETWEEN opens AND closes THEN from_micros
        END::BIGINT AS rescaled,
        longitude = 0 AND latitude = 0 AND depth = 0 AS is_default,
        abs(latitude) > 90 AND abs(latitude) <= 180 AND abs(longitude) <= 90 AS is_swapped,
        longitude > 180 AND longitude < 360 AS is_unwrapped
    FROM bounded
)
SELECT
    id,
    coalesce(rescaled, time) AS time,
    place,
    magnitude,
    CASE
        WHEN is_default THEN NULL
        WHEN is_swapped THEN latitude
        WHEN is_unwrapped THEN longitude - 360
        ELSE longitude
    END AS longitude,
    CASE WHEN is_default THEN NULL WHEN is_swapped THEN longitude ELSE latitude END AS latitude,
    if(is_default, NULL, depth) AS depth,
    file_name,
    concat_ws(
        ',',
        if(rescaled IS NOT NULL, 'time_unit', NULL),
        if(is_default, 'default_position', NULL),
        if(is_swapped, 'swapped_axes', NULL),
        if(is_unwrapped, 'longitude_range', NULL)
    ) AS repairs
FROM judged
