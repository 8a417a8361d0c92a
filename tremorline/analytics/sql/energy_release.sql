SELECT
    area,
    event_date,
    sum(10 ** (1.5 * magnitude + 4.8)) AS joules,
    sum(joules) OVER (PARTITION BY area ORDER BY event_date) AS cumulative_joules,
    10 ** (1.5 * max(magnitude) + 4.8) / joules AS strongest_share
FROM ${distinct_events}
GROUP BY area, event_date
