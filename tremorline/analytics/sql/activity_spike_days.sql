WITH days AS (
    SELECT area, event_date, count(*) AS events, max(magnitude) AS max_magnitude
    FROM ${distinct_events}
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(events), 0)::BIGINT FROM days AS earlier
        WHERE earlier.area = days.area AND days.event_date - earlier.event_date BETWEEN 1 AND 15
    ) AS previous_events
    FROM days
)
SELECT area, event_date, events, previous_events, max_magnitude
FROM compared
WHERE events >= 5 AND 5 * events > previous_events
    AND event_date >= (SELECT min(event_date) + 15 FROM days)
