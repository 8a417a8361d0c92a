SELECT
    max(id) AS last_id, time, latitude, longitude, depth,
    arg_max_null(place, id) AS place,
    arg_max_null(magnitude, id) AS magnitude,
    count(*) AS reports,
    count(DISTINCT file_name) AS snapshots,
    min(file_name) AS first_file,
    max(file_name) AS last_file
FROM ${finite_raw}
WHERE time IS NOT NULL
GROUP BY time, latitude, longitude, depth
