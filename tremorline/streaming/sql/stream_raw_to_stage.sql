WITH fetched AS (
    SELECT min(id) AS id, time, place, magnitude, latitude, longitude, depth
    FROM ${finite_raw}
    WHERE time >= epoch_ms(DATE '1900-01-01') AND time < epoch_ms(DATE '2100-01-01')
    GROUP BY ALL
)
SELECT * EXCLUDE (id) FROM ${staged_rows}
