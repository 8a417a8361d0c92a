WITH versions AS (
    SELECT
        event_id,
        coalesce(properties.net, 'unknown') AS net,
        properties.status IS NOT DISTINCT FROM 'deleted' AS is_deleted,
        if(isfinite(properties.mag), properties.mag, NULL) AS magnitude,
        ${marker_color} AS color,
        row_number() OVER (
            PARTITION BY event_id ORDER BY properties.updated NULLS FIRST, delivery_id
        ) AS number,
        count(*) OVER (PARTITION BY event_id) AS deliveries
    FROM feed_features
),
compared AS (
    SELECT newest.net, newest.is_deleted,
        if(newest.is_deleted, NULL, newest.magnitude - oldest.magnitude) AS shift,
        newest.color <> oldest.color AS recolored
    FROM versions AS newest JOIN versions AS oldest USING (event_id)
    WHERE newest.number = newest.deliveries AND oldest.number = 1
)
SELECT
    net,
    count(*) AS events,
    count(*) FILTER (is_deleted) AS deleted,
    count(shift) AS compared,
    count(shift) FILTER (recolored) AS recolored,
    avg(shift) AS mean_shift,
    avg(abs(shift)) AS mean_absolute_shift
FROM compared
GROUP BY net
