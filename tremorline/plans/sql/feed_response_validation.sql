WITH listed AS (
    SELECT response_id, run_date, json_extract(document, '$.features[*]') AS features
    FROM ${good_responses}
    WHERE json_type(document, '$.features') = 'ARRAY'
),
checked AS (
    SELECT
        response_id,
        bool_and(coalesce(
            json_exists(feature, '$.properties.time')
            AND json_exists(feature, '$.properties.place')
            AND json_exists(feature, '$.properties.mag')
            AND json_array_length(feature, '$.geometry.coordinates') >= 3,
            false
        )) AS complete,
        count(*) FILTER (
            (feature ->> '$.properties.time')::BIGINT
            NOT BETWEEN epoch_ms(run_date - 15) AND epoch_ms(run_date)
        ) AS outside
    FROM (SELECT response_id, run_date, unnest(features) AS feature FROM listed)
    GROUP BY response_id
)
SELECT
    response_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN good.document IS NULL THEN 'unreadable'
        WHEN features IS NULL THEN 'no_features'
        WHEN NOT complete THEN 'incomplete'
        ELSE 'ok'
    END AS verdict,
    len(features) AS feature_count,
    CASE WHEN features IS NOT NULL THEN coalesce(outside, 0) END AS outside_window
FROM feed_responses
LEFT JOIN ${good_responses} AS good USING (response_id)
LEFT JOIN listed USING (response_id)
LEFT JOIN checked USING (response_id)
