WITH seen AS ${sightings},
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM seen)
    QUALIFY previous_date IS NOT NULL
),
newer AS (FROM seen JOIN steps USING (snapshot_date)),
older AS (
    SELECT steps.*, first_id, time, magnitude
    FROM seen JOIN steps ON seen.snapshot_date = steps.previous_date
)
SELECT
    snapshot_date,
    previous_date,
    count(*) FILTER (older.time IS NULL) AS added,
    count(*) FILTER (older.time = newer.time AND older.magnitude IS DISTINCT FROM newer.magnitude)
        AS revised,
    count(*) FILTER (older.time = newer.time) - revised AS unchanged,
    count(*) FILTER (newer.time IS NULL AND older.time < epoch_ms(snapshot_date - 15)) AS aged_out,
    count(*) FILTER (newer.time IS NULL) - aged_out AS withdrawn
FROM newer FULL JOIN older USING (snapshot_date, previous_date, first_id)
GROUP BY snapshot_date, previous_date
