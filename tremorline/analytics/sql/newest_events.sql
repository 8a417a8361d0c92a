SELECT id, (row_number() OVER (ORDER BY dt DESC NULLS FIRST, id DESC))::INT AS row_no,
    dt, region, place, magnitude, latitude, longitude, depth
FROM stage_quakes
QUALIFY row_no <= 500
