-- A row for each feature in the last good response to each request.
WITH pages AS (
    SELECT * FROM ${good_responses}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_date, page_id)
),
features AS (
    SELECT response_id, run_date, unnest(listed) AS feature,
        generate_subscripts(listed, 1) AS feature_no
    FROM (SELECT *, json_extract(document, '$.features[*]') AS listed FROM pages)
),
located AS (
    SELECT *, (feature -> '$.geometry.coordinates')::DOUBLE[] AS position FROM features
)
SELECT
    run_date,
    feature_no,
    response_id,
    (feature ->> '$.properties.time')::BIGINT AS time,
    feature ->> '$.properties.place' AS place,
    (feature ->> '$.properties.mag')::DOUBLE AS magnitude,
    CASE WHEN len(position) >= 1 THEN position[1] ELSE 0 END AS longitude,
    CASE WHEN len(position) >= 2 THEN position[2] ELSE 0 END AS latitude,
    CASE WHEN len(position) >= 3 THEN position[3] ELSE 0 END AS depth,
    strftime(run_date, 'earthquake_data_%Y_%m_%d.csv') AS file_name
FROM located
