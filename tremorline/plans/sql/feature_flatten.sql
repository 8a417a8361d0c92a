SELECT delivery_id, time, place, magnitude, longitude, latitude, depth,
    strftime(received_at, 'earthquake_data_%Y_%m_%d.csv') AS file_name
FROM ${flat_deliveries}
