SELECT
    region,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, region) AS rank_no,
    rank_no <= 3 AS is_top
FROM stage_quakes
WHERE region IS NOT NULL
GROUP BY region
