WITH loaded AS (
    SELECT * REPLACE (nullif(place, '') AS place) FROM ${current_page_rows}
    WHERE run_date = '2024-03-13'
),
raw AS (
    SELECT * FROM raw_quakes WHERE file_name IS DISTINCT FROM 'earthquake_data_2024_03_13.csv'
    UNION ALL BY NAME
    FROM loaded
),
in_window AS (
    FROM raw
    WHERE time >= epoch_ms(TIMESTAMP '2024-02-27')
        AND time < epoch_ms(TIMESTAMP '2024-03-14 00:00:01')
),
fetched AS (
    FROM in_window
    QUALIFY 1 = row_number() OVER (
        PARTITION BY
            time,
            if(isfinite(latitude), latitude, NULL),
            if(isfinite(longitude), longitude, NULL),
            if(isfinite(depth), depth, NULL)
        ORDER BY response_id DESC NULLS LAST, feature_no DESC, id DESC
    )
),
added AS ${staged_rows},
stage AS (
    FROM ${stage_compaction} WHERE dt IS NULL OR dt < '2024-02-27' OR dt >= '2024-03-14 00:00:01'
    UNION ALL BY NAME
    FROM added
),
counts AS (
    SELECT
        'earthquake_data_2024_03_13.csv' AS loaded_file,
        (SELECT count(*) FROM loaded) AS loaded,
        (SELECT count(*) FROM raw WHERE time IS NULL) AS missing_time,
        (SELECT count(*) FROM in_window) - (SELECT count(*) FROM fetched) AS repeats,
        (SELECT count(*) FROM fetched) - (SELECT count(*) FROM added) AS quarantined,
        (SELECT count(*) FROM added) AS inserted
),
figures AS (
    SELECT
        count(*) AS total,
        avg(magnitude) FILTER (isfinite(magnitude)) AS avg_magnitude,
        max(magnitude) FILTER (isfinite(magnitude)) AS max_magnitude,
        min(dt) AS earliest,
        max(dt) AS latest,
        count(DISTINCT region) AS region_count
    FROM stage
),
peak AS (
    SELECT dt::DATE AS peak_date, count(*) AS peak_count
    FROM (FROM stage ORDER BY dt DESC NULLS FIRST LIMIT 500)
    WHERE dt IS NOT NULL
    GROUP BY peak_date
    ORDER BY peak_count DESC, peak_date
    LIMIT 1
)
SELECT * FROM counts LEFT JOIN figures ON inserted > 0 LEFT JOIN peak ON true
