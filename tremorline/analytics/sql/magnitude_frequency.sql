WITH binned AS (SELECT area, floor(10 * magnitude + 0.5) / 10 AS binned FROM ${distinct_events}),
fullest AS (
    SELECT area, binned AS completeness
    FROM binned
    GROUP BY area, binned
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, binned) = 1
)
SELECT
    area,
    count(*) AS events,
    completeness,
    count(*) FILTER (binned >= completeness) AS complete_events,
    log10(exp(1)) / (avg(binned) FILTER (binned >= completeness) - completeness + 0.05) AS b_value,
    log10(complete_events) + b_value * completeness AS a_value
FROM binned JOIN fullest USING (area)
GROUP BY area, completeness
HAVING count(*) >= 50
