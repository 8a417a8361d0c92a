WITH shown AS (SELECT * FROM stage_quakes)
SELECT * FROM ${headline_figures}
