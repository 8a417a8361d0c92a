-- Every delivery with its members as columns, and whether it is its event's newest.
SELECT
    delivery_id,
    received_at,
    event_id,
    properties.time AS time,
    properties.place AS place,
    properties.mag AS magnitude,
    properties.status AS status,
    CASE WHEN len(geometry.coordinates) >= 1 THEN geometry.coordinates[1] ELSE 0 END AS longitude,
    CASE WHEN len(geometry.coordinates) >= 2 THEN geometry.coordinates[2] ELSE 0 END AS latitude,
    CASE WHEN len(geometry.coordinates) >= 3 THEN geometry.coordinates[3] ELSE 0 END AS depth,
    row_number() OVER (
        PARTITION BY event_id ORDER BY properties.updated DESC NULLS LAST, delivery_id DESC
    ) AS age_rank
FROM feed_features
