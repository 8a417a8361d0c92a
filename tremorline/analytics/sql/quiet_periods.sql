WITH pauses AS (
    SELECT area, dt,
        (epoch_us(lead(dt) OVER (PARTITION BY area ORDER BY dt)) - epoch_us(dt)) / 1e6 AS gap
    FROM ${distinct_events}
    QUALIFY gap IS NOT NULL
)
SELECT
    area,
    count(*) AS gaps,
    median(gap) AS median_gap_seconds,
    max(gap) AS longest_gap_seconds,
    first(dt ORDER BY gap DESC, dt) AS longest_gap_start
FROM pauses
GROUP BY area
