SELECT shock.id, shock.dt, shock.magnitude,
    count(*) FILTER (delay_days < 0) AS foreshocks,
    count(*) FILTER (delay_days > 0) AS aftershocks,
    max(near.magnitude) FILTER (delay_days > 0) AS strongest_aftershock
FROM ${distinct_events} AS shock
LEFT JOIN ${weaker_neighbours} AS near ON shock.id = shock_id
WHERE shock.magnitude >= 5
GROUP BY ALL
