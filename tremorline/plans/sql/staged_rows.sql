-- The stage rows for those raw rows of `fetched` whose text fits.
SELECT id, epoch_ms(time) AS dt, region, place, magnitude, latitude, longitude, depth,
    time AS raw_time
FROM ${split_places}
WHERE greatest(length(region), length(place)) <= 255
