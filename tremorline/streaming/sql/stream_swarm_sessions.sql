WITH located AS (
    SELECT event_id, dt, magnitude,
        floor(4 * geometry.coordinates[1])::INT AS cell_x,
        floor(4 * geometry.coordinates[2])::INT AS cell_y
    FROM ${timed_deliveries}
    WHERE abs(geometry.coordinates[1]) <= 180 AND abs(geometry.coordinates[2]) <= 90
),
paused AS (
    SELECT *, dt > lag(dt) OVER (PARTITION BY cell_x, cell_y ORDER BY dt) + INTERVAL 6 HOUR AS pause
    FROM located
),
numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY cell_x, cell_y ORDER BY dt) AS run
    FROM paused
)
SELECT cell_x, cell_y, min(dt) AS started, max(dt) AS ended,
    count(DISTINCT event_id) AS events,
    max(magnitude) AS max_magnitude
FROM numbered
GROUP BY cell_x, cell_y, run
HAVING count(DISTINCT event_id) >= 5
