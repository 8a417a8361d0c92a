WITH records AS ${snapshot_records},
latest AS (
    SELECT file_name FROM snapshot_files
    WHERE file_name GLOB 'earthquake_data_*.csv'
    ORDER BY modified_at DESC, file_name DESC
    LIMIT 1
),
accepted AS (FROM latest EXCEPT SELECT file_name FROM records WHERE reason IS NOT NULL)
SELECT time, place, magnitude, longitude, latitude, depth, file_name
FROM raw_quakes ANTI JOIN accepted USING (file_name)
UNION ALL
SELECT time, place, magnitude, longitude, latitude, depth, file_name
FROM records SEMI JOIN accepted USING (file_name)
