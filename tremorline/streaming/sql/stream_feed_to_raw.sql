SELECT * EXCLUDE (run_date, feature_no) FROM ${current_page_rows}
