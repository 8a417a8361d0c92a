WITH pages AS (
    SELECT run_date, count(*) AS attempts, count(document) AS successes
    FROM feed_responses LEFT JOIN ${good_responses} USING (response_id, run_date, page_id)
    GROUP BY run_date, page_id
),
extracted AS (SELECT run_date, count(*) AS features FROM ${current_page_rows} GROUP BY run_date)
SELECT
    run_date,
    sum(attempts)::BIGINT AS attempts,
    sum(attempts - successes)::BIGINT AS refused,
    count(*) AS pages,
    count(*) FILTER (successes BETWEEN 1 AND attempts - 1) AS recovered_pages,
    count(*) FILTER (successes = 0) AS missing_pages,
    coalesce(max(features), 0) AS features
FROM pages LEFT JOIN extracted USING (run_date)
GROUP BY run_date
