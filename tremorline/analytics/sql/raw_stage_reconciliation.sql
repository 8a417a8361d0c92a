WITH both_tables AS (
    SELECT try(epoch_ms(time)::DATE) AS event_date, magnitude, true AS is_raw FROM raw_quakes
    UNION ALL
    SELECT dt::DATE, magnitude, false FROM stage_quakes
)
SELECT
    event_date,
    count(*) FILTER (is_raw) AS raw_rows,
    count(*) FILTER (NOT is_raw) AS stage_rows,
    max(magnitude) FILTER (is_raw AND isfinite(magnitude)) AS raw_max_magnitude,
    max(magnitude) FILTER (NOT is_raw AND isfinite(magnitude)) AS stage_max_magnitude,
    CASE
        WHEN stage_rows = 0 THEN 'raw_only'
        WHEN raw_rows = 0 THEN 'stage_only'
        WHEN raw_rows = stage_rows AND raw_max_magnitude IS NOT DISTINCT FROM stage_max_magnitude
            THEN 'agree'
        ELSE 'differ'
    END AS state
FROM both_tables
WHERE year(event_date) BETWEEN 1900 AND 2099
GROUP BY event_date
