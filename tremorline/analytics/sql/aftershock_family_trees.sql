WITH RECURSIVE parents AS (
    SELECT id, arg_max(shock_id, (shock_dt, shock_id)) AS parent_id
    FROM ${weaker_neighbours}
    WHERE delay_days > 0
    GROUP BY id
),
traced AS (
    SELECT id, NULL::BIGINT AS parent_id, id AS root_id, 0 AS generation
    FROM ${distinct_events} ANTI JOIN parents USING (id)
    UNION ALL
    SELECT parents.id, parents.parent_id, root_id, generation + 1
    FROM parents JOIN traced ON parents.parent_id = traced.id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM traced
