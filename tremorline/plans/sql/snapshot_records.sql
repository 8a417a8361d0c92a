-- The data lines of all snapshots, with their values and the reason if they are malformed.
WITH split AS (
    SELECT *,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]+(?:"[^,"]*"[^,"]*)*|),', 1) AS pieces
    FROM snapshot_lines
    WHERE file_name GLOB 'earthquake_data_*.csv'
        AND line NOT IN ('', 'time,place,magnitude,longitude,latitude,depth,file_name')
),
unquoted AS (
    SELECT *,
        [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS fields
    FROM split
)
SELECT
    line_id,
    line,
    try_cast(split_part(fields[1], '.', 1) AS BIGINT) AS time,
    fields[2] AS place,
    try_cast(fields[3] AS DOUBLE) AS magnitude,
    try_cast(fields[4] AS DOUBLE) AS longitude,
    try_cast(fields[5] AS DOUBLE) AS latitude,
    try_cast(fields[6] AS DOUBLE) AS depth,
    file_name,
    CASE
        WHEN len(pieces) <> 7 OR array_to_string(pieces, ',') <> line THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[+-]?\d+(\.0)?') THEN 'bad_time'
        WHEN list_bool_or([
            NOT regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR f IN fields[3:6]
        ]) THEN 'bad_number'
    END AS reason
FROM unquoted
