SELECT * EXCLUDE (run_date, feature_no, response_id) REPLACE (nullif(place, '') AS place)
FROM ${current_page_rows}
