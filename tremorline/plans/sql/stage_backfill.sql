WITH fetched AS (
    SELECT * FROM ${finite_raw}
    WHERE time >= epoch_ms(DATE '1900-01-01') AND time < epoch_ms(DATE '2100-01-01')
    QUALIFY id = max(id) OVER (PARTITION BY time, latitude, longitude, depth)
)
SELECT * RENAME (id AS source_id) FROM ${staged_rows}
