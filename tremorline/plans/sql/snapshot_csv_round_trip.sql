SELECT
    time,
    nullif(place, '') AS place,
    if(isnan(magnitude), NULL, magnitude) AS magnitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(depth), NULL, depth) AS depth,
    nullif(file_name, '') AS file_name
FROM raw_quakes
