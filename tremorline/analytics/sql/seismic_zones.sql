WITH RECURSIVE cells AS (
    SELECT
        if(longitude = 180, -720, floor(4 * longitude))::INT AS cell_x,
        floor(4 * latitude)::INT AS cell_y,
        count(*) AS events
    FROM ${distinct_events}
    GROUP BY ALL
    HAVING count(*) >= 3
),
touching AS (
    SELECT [a.cell_y, a.cell_x] AS here, [b.cell_y, b.cell_x] AS there
    FROM cells AS a
    JOIN cells AS b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
        AND abs(a.cell_x - b.cell_x) IN (0, 1, 1439)
),
connected AS (
    FROM touching
    UNION
    SELECT connected.here, touching.there
    FROM connected JOIN touching ON connected.there = touching.here
),
zones AS (SELECT here, min(there) AS corner FROM connected GROUP BY here)
SELECT cell_x, cell_y, events,
    corner[2] AS zone_x,
    corner[1] AS zone_y,
    count(*) OVER (PARTITION BY corner) AS zone_cells,
    (sum(events) OVER (PARTITION BY corner))::BIGINT AS zone_events
FROM cells JOIN zones ON here = [cell_y, cell_x]
