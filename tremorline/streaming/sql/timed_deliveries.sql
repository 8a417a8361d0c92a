-- The deliveries whose event time is plausible.
SELECT *,
    try(epoch_ms(properties.time)) AS dt,
    if(isfinite(properties.mag), properties.mag, NULL) AS magnitude
FROM feed_features
WHERE year(dt) BETWEEN 1900 AND 2099
