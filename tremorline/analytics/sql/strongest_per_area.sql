SELECT area,
    (row_number() OVER (PARTITION BY area ORDER BY magnitude DESC, dt, id))::INT AS rank_no,
    id, dt, magnitude, latitude, longitude
FROM ${distinct_events}
QUALIFY rank_no <= 5
