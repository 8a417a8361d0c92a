WITH starts AS (
    SELECT * FROM ${sightings}
    WINDOW by_date AS (PARTITION BY first_id ORDER BY snapshot_date)
    QUALIFY row_number() OVER by_date = 1 OR magnitude IS DISTINCT FROM lag(magnitude) OVER by_date
)
SELECT first_id, (row_number() OVER versions)::INT AS version, time, magnitude,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY first_id ORDER BY snapshot_date)
