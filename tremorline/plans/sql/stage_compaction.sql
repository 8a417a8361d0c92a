SELECT *
FROM stage_quakes
QUALIFY dt IS NULL OR id = max(id) OVER (
    PARTITION BY
        dt,
        if(isfinite(latitude), latitude, NULL),
        if(isfinite(longitude), longitude, NULL),
        if(isfinite(depth), depth, NULL)
)
