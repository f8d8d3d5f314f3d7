-- Retention by first-activity year.
WITH act AS (
    SELECT user_id, year, bool_or(rated) AS rated FROM (
        SELECT user_id, CAST(year(make_timestamp(rating_time * 1000000)) AS INTEGER) AS year, true AS rated FROM ratings
        UNION ALL
        SELECT user_id, CAST(year(make_timestamp(tag_time * 1000000)) AS INTEGER), false FROM tags) e
    WHERE user_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
),
c AS (SELECT *, min(year) OVER (PARTITION BY user_id) AS cohort_year FROM act)
SELECT cohort_year, year, count(*) AS users, count(*) FILTER (WHERE rated) AS raters FROM c GROUP BY 1, 2
