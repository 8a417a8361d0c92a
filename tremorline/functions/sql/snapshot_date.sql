-- The real date in a `file_name` of exactly the usual form.
CASE WHEN regexp_full_match(file_name, 'earthquake_data_\d{4}_\d{2}_\d{2}\.csv')
    THEN try_strptime(file_name, 'earthquake_data_%Y_%m_%d.csv')::DATE
END
