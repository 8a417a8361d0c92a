WITH reports AS (
    SELECT id, time, ${snapshot_date} AS snapshot_date,
        max(snapshot_date) OVER (PARTITION BY time, latitude, longitude, depth) AS last_seen
    FROM ${finite_raw}
    WHERE time IS NOT NULL AND snapshot_date IS NOT NULL
),
withdrawn AS (
    SELECT id, min(later) AS withdrawn_on
    FROM reports
    JOIN (SELECT DISTINCT snapshot_date AS later FROM reports)
        ON later > last_seen AND time BETWEEN epoch_ms(later - 15) AND epoch_ms(later)
    GROUP BY id
)
SELECT id, time, file_name, if(withdrawn_on IS NULL, 'raw', 'archive') AS stored_in, withdrawn_on
FROM raw_quakes LEFT JOIN withdrawn USING (id)
