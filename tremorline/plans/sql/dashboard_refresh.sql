WITH shown AS (SELECT * FROM stage_quakes ORDER BY dt DESC NULLS FIRST, id DESC LIMIT 500)
SELECT * FROM ${headline_figures}
