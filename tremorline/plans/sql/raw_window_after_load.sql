-- The raw rows in the window of 2024-03-13, once that day's snapshot is loaded.
SELECT *
FROM (
    SELECT * FROM raw_quakes WHERE file_name IS DISTINCT FROM 'earthquake_data_2024_03_13.csv'
    UNION ALL BY NAME
    SELECT * FROM ${extract_feed_snapshots} WHERE file_name = 'earthquake_data_2024_03_13.csv'
)
WHERE time >= epoch_ms(TIMESTAMP '2024-02-27') AND time < epoch_ms(TIMESTAMP '2024-03-14 00:00:01')
