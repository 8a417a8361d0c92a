-- The rows of `fetched`, with their place text split into region and place.
WITH halves AS (
    SELECT
        * EXCLUDE (place),
        place AS raw_place,
        CASE
            WHEN contains(place, ' of ') THEN string_split(place, ' of ')
            WHEN contains(place, ',') THEN [split_part(place, ',', -1), split_part(place, ',', 1)]
        END AS half
    FROM fetched
)
SELECT
    * EXCLUDE (half),
    coalesce(regexp_replace(half[1], ${padding_pattern}, '', 'g'), 'Unknown') AS region,
    coalesce(regexp_replace(half[2], ${padding_pattern}, '', 'g'), raw_place) AS place
FROM halves
