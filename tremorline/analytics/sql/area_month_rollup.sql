SELECT
    ['area_month', 'area', NULL, 'all'][grouping(area, month) + 1] AS level,
    coalesce(area, '*') AS area,
    coalesce(month, '*') AS month,
    count(*) AS events,
    count(*) FILTER (magnitude < 2) AS green,
    count(*) FILTER (magnitude >= 2 AND magnitude < 4) AS orange,
    count(*) FILTER (magnitude >= 4) AS red,
    max(magnitude) AS max_magnitude,
    avg(depth) AS avg_depth,
    count(DISTINCT event_date) AS active_days
FROM (SELECT *, strftime(dt, '%Y-%m') AS month FROM ${distinct_events})
GROUP BY ROLLUP (area, month)
HAVING count(*) > 0
