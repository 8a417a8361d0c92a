-- Each instant ends up as the last run whose window holds it saw the raw table.
WITH runs AS (
    SELECT DISTINCT
        run_date,
        strftime(run_date, 'earthquake_data_%Y_%m_%d.csv') AS file_name,
        (run_date - 15)::TIMESTAMP AS opens,
        run_date + 1 + INTERVAL 1 SECOND AS closes
    FROM feed_responses
),
history AS (
    SELECT raw_quakes.*, run_date AS removed_by FROM raw_quakes LEFT JOIN runs USING (file_name)
    UNION ALL BY NAME
    SELECT extracted.*, run_date AS added_by
    FROM ${extract_feed_snapshots} AS extracted JOIN runs USING (file_name)
),
fetched AS (
    SELECT *
    FROM (
        SELECT *, (
            SELECT max(run_date) FROM runs WHERE time >= epoch_ms(opens) AND time < epoch_ms(closes)
        ) AS last_run
        FROM history
    )
    WHERE last_run >= coalesce(added_by, last_run) AND coalesce(last_run < removed_by, true)
),
restated AS (
    SELECT dt, region, magnitude FROM ${staged_rows}
    UNION ALL
    SELECT dt, region, magnitude FROM stage_quakes
    WHERE dt IS NOT NULL AND NOT EXISTS (FROM runs WHERE dt >= opens AND dt < closes)
)
SELECT
    dt::DATE AS event_date,
    count(*) AS row_count,
    avg(magnitude) FILTER (isfinite(magnitude)) AS avg_magnitude,
    count(DISTINCT region) AS region_count
FROM restated
GROUP BY 1
