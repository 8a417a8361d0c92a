WITH days AS (
    SELECT dt::DATE AS event_date, count(*) AS row_count
    FROM stage_quakes
    WHERE dt IS NOT NULL
    GROUP BY 1
)
SELECT *,
    (row_count + lag(row_count, 1) OVER by_date + lag(row_count, 2) OVER by_date) / 3 AS moving_avg,
    row_number() OVER (ORDER BY row_count DESC, event_date) = 1 AS is_peak
FROM days
WINDOW by_date AS (ORDER BY event_date)
