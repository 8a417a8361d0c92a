WITH RECURSIVE origins AS (
    SELECT min(id) AS origin_id, time, latitude, longitude
    FROM raw_quakes
    WHERE time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
),
links AS (
    SELECT a.origin_id, b.origin_id AS other_id
    FROM origins AS a
    JOIN origins AS b ON b.time BETWEEN a.time::HUGEINT - 2500 AND a.time::HUGEINT + 2500
    WHERE ${distance_km} <= 15
),
chained AS (
    FROM links
    UNION
    SELECT chained.origin_id, links.other_id
    FROM chained JOIN links ON chained.other_id = links.origin_id
),
grouped AS (SELECT origin_id, min(other_id) AS group_id FROM chained GROUP BY origin_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM origins JOIN grouped USING (origin_id)
