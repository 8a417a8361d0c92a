-- One row per event and snapshot date. An event is known by its lowest id.
WITH reports AS (
    SELECT *, ${snapshot_date} AS snapshot_date,
        min(id) OVER (PARTITION BY time, latitude, longitude, depth) AS first_id
    FROM ${finite_raw}
    WHERE time IS NOT NULL AND snapshot_date IS NOT NULL
)
SELECT first_id, time, snapshot_date, arg_max_null(magnitude, id) AS magnitude
FROM reports
GROUP BY ALL
