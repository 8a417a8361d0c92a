WITH magnitudes AS (SELECT magnitude FROM stage_quakes WHERE isfinite(magnitude)),
extent AS (
    SELECT min(magnitude) AS lo, max(magnitude) AS hi, unnest(range(19))::INT AS bin
    FROM magnitudes
    HAVING count(*) > 0
),
bins AS (
    SELECT bin,
        lo + bin * ((hi - lo) / 19) AS lower_edge,
        if(bin = 18, hi, lo + (bin + 1) * ((hi - lo) / 19)) AS upper_edge
    FROM extent
)
SELECT bin, lower_edge, upper_edge, count(magnitude) AS row_count
FROM bins
LEFT JOIN magnitudes ON magnitude >= lower_edge AND (magnitude < upper_edge OR bin = 18)
GROUP BY ALL
