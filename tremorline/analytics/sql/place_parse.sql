WITH fetched AS (
    SELECT place, count(*) AS row_count FROM raw_quakes WHERE place IS NOT NULL GROUP BY place
)
SELECT
    raw_place,
    CASE
        WHEN contains(raw_place, ' of ') THEN 'of'
        WHEN contains(raw_place, ',') THEN 'comma'
        ELSE 'none'
    END AS split_rule,
    region, place, row_count
FROM ${split_places}
