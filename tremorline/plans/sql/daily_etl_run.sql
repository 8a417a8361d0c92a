WITH fetched AS ${raw_window_after_load},
inserted AS ${staged_rows},
kept AS (FROM stage_quakes WHERE dt IS NULL OR dt < '2024-02-27' OR dt >= '2024-03-14 00:00:01'),
counts AS (
    SELECT
        (SELECT count(*) FROM ${current_page_rows} WHERE run_date = '2024-03-13') AS extracted,
        (SELECT count(*) FROM raw_quakes WHERE file_name = 'earthquake_data_2024_03_13.csv')
            AS raw_deleted,
        (SELECT count(*) FROM stage_quakes) - (SELECT count(*) FROM kept) AS stage_deleted,
        (SELECT count(*) FROM inserted) AS stage_inserted,
        (SELECT count(*) FROM fetched) - (SELECT count(*) FROM inserted) AS quarantined
),
figures AS (
    SELECT
        count(*) AS total,
        avg(magnitude) FILTER (isfinite(magnitude)) AS avg_magnitude,
        max(magnitude) FILTER (isfinite(magnitude)) AS max_magnitude,
        min(dt) AS earliest,
        max(dt) AS latest,
        count(DISTINCT region) AS region_count
    FROM (FROM inserted UNION ALL BY NAME FROM kept)
)
SELECT * FROM counts LEFT JOIN figures ON stage_inserted > 0
