WITH seen AS ${sightings},
lags AS (
    SELECT (min(snapshot_date) - epoch_ms(time)::DATE)::INT AS lag_days
    FROM seen
    WHERE time >= (SELECT epoch_ms(min(snapshot_date)) FROM seen)
        AND time < epoch_ms(DATE '2100-01-01')
    GROUP BY first_id, time
)
SELECT lag_days, count(*) AS events,
    sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM lags
GROUP BY lag_days
