CASE
    WHEN isfinite(magnitude) AND magnitude < 2 THEN 'green'
    WHEN isfinite(magnitude) AND magnitude < 4 THEN 'orange'
    ELSE 'red'
END
