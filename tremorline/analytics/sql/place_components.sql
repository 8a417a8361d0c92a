WITH places AS (
    SELECT
        place AS raw_place,
        count(*) AS row_count,
        regexp_replace(place, ${padding_pattern}, '', 'g') AS stripped,
        regexp_extract(stripped, '(?is)^(\d{1,5}) ?km ([nesw]+) of (.*)$', ['km', 'point', 'rest'])
            AS parts,
        -- The sixteen compass points, clockwise from north.
        list_position(
            string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' '),
            upper(parts['point'])
        ) AS point
    FROM raw_quakes
    WHERE place IS NOT NULL
    GROUP BY place
),
split AS (
    SELECT *,
        string_split(if(point IS NULL, stripped, parts.rest), ',') AS pieces,
        if(len(pieces) > 1, array_to_string(pieces[:-2], ','), pieces[1]) AS head,
        if(len(pieces) > 1, pieces[-1], NULL) AS tail
    FROM places
)
SELECT
    raw_place,
    if(point IS NULL, NULL, parts.km)::INT AS distance_km,
    (point - 1) * 22.5::DOUBLE AS bearing_degrees,
    nullif(regexp_replace(head, ${padding_pattern}, '', 'g'), '') AS locality,
    nullif(regexp_replace(tail, ${padding_pattern}, '', 'g'), '') AS area,
    row_count
FROM split
