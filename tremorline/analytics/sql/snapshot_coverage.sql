WITH named AS (
    SELECT ${snapshot_date} AS snapshot_date, true AS is_file FROM snapshot_files
    UNION ALL
    SELECT ${snapshot_date}, false FROM raw_quakes
),
calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM named
),
days AS (
    SELECT snapshot_date,
        count(*) FILTER (is_file) > 0 AS on_disk,
        count(*) FILTER (NOT is_file) AS raw_rows
    FROM calendar LEFT JOIN named USING (snapshot_date)
    GROUP BY snapshot_date
)
SELECT *,
    CASE
        WHEN on_disk AND raw_rows > 0 THEN 'loaded'
        WHEN on_disk THEN 'not_loaded'
        WHEN raw_rows > 0 THEN 'file_gone'
        ELSE 'missed'
    END AS state,
    (snapshot_date - (
        SELECT max(snapshot_date) FROM days AS earlier
        WHERE earlier.snapshot_date < days.snapshot_date AND earlier.raw_rows > 0
    ))::INT AS days_since_load
FROM days
