SELECT
    unnest([1, 2, 3, 4, 5, 6, 7]) AS line_no,
    -- The dashboard's labels, from top to bottom.
    unnest([
        'Total Earthquakes', 'Average Magnitude', 'Max Magnitude', 'Min Magnitude',
        'Average Depth', 'Date Range', 'Regions with Most Activity'
    ]) AS metric,
    unnest([
        count(*)::VARCHAR,
        printf('%.2f', avg(magnitude) FILTER (isfinite(magnitude))),
        printf('%.2f', max(magnitude) FILTER (isfinite(magnitude))),
        printf('%.2f', min(magnitude) FILTER (isfinite(magnitude))),
        printf('%.2f km', avg(depth) FILTER (isfinite(depth))),
        min(dt)::DATE || ' to ' || max(dt)::DATE,
        (SELECT string_agg(region, ', ' ORDER BY rank_no) FROM ${region_ranking} WHERE is_top)
    ]) AS display
FROM stage_quakes
