WITH incoming AS (
    SELECT file_name, count(*) AS lines, count(reason) AS malformed, max(time) AS new_max
    FROM ${snapshot_records}
    GROUP BY file_name
),
held AS (SELECT file_name, count(*) AS held, max(time) AS old_max FROM raw_quakes GROUP BY 1)
SELECT
    file_name,
    if(malformed > 0, 'rejected', 'loaded') AS status,
    coalesce(lines, 0) AS data_lines,
    coalesce(malformed, 0) AS malformed_lines,
    if(malformed > 0, 0, coalesce(held, 0)) AS deleted,
    if(malformed > 0, 0, coalesce(lines, 0)) AS inserted,
    coalesce(if(malformed > 0, held, lines), 0) AS raw_rows,
    if(malformed > 0, old_max, new_max) AS max_time
FROM snapshot_files
LEFT JOIN incoming USING (file_name)
LEFT JOIN held USING (file_name)
WHERE file_name GLOB 'earthquake_data_*.csv'
