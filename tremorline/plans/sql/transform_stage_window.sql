WITH fetched AS (
    SELECT * FROM raw_quakes
    WHERE time >= epoch_ms(TIMESTAMP '2024-02-24')
        AND time < epoch_ms(TIMESTAMP '2024-03-11 00:00:01')
)
SELECT * EXCLUDE (id) FROM ${staged_rows}
UNION ALL
SELECT * EXCLUDE (id, created_at) FROM stage_quakes
WHERE dt IS NULL OR dt < '2024-02-24' OR dt >= '2024-03-11 00:00:01'
