SELECT * EXCLUDE (id) FROM stage_quakes
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM stage_quakes_v1
