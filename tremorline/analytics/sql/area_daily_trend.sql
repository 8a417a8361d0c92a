WITH quakes AS ${distinct_events},
calendar AS (
    SELECT area,
        unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
            AS event_date
    FROM quakes
    GROUP BY area
),
days AS (
    SELECT area, event_date, count(id) AS events
    FROM calendar LEFT JOIN quakes USING (area, event_date)
    GROUP BY ALL
)
SELECT *,
    (events + lag(events, 1) OVER by_date + lag(events, 2) OVER by_date) / 3 AS moving_avg,
    (sum(events) OVER (by_date ROWS 14 PRECEDING))::BIGINT AS total_15d,
    row_number() OVER (PARTITION BY area ORDER BY events DESC, event_date) = 1 AS is_peak
FROM days
WINDOW by_date AS (PARTITION BY area ORDER BY event_date)
