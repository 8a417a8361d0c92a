SELECT
    coalesce(file_name, '') AS file_name,
    count(*) AS row_count,
    count(*) FILTER (time IS NULL) AS missing_time,
    count(*) FILTER (time < epoch_ms(DATE '1900-01-01') OR time >= epoch_ms(DATE '2100-01-01'))
        AS bad_time,
    count(*) FILTER (coalesce(place, '') = '') AS missing_place,
    count(*) FILTER (magnitude IS NULL) AS missing_magnitude,
    count(*) FILTER ((abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE) AS bad_position,
    count(*) FILTER (latitude = 0 AND longitude = 0) AS zero_position,
    count(*) FILTER (depth IS NULL OR depth < -10 OR depth > 800) AS bad_depth,
    count(*) - count(DISTINCT (time, place, magnitude, longitude, latitude, depth)) AS repeats
FROM ${finite_raw}
GROUP BY 1
