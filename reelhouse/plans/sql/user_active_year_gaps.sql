-- Users with idle years between active years.
WITH act AS (
    SELECT user_id, year, bool_or(rated) AS rated FROM (
        SELECT user_id, CAST(year(make_timestamp(rating_time * 1000000)) AS INTEGER) AS year, true AS rated FROM ratings
        UNION ALL
        SELECT user_id, CAST(year(make_timestamp(tag_time * 1000000)) AS INTEGER), false FROM tags) e
    WHERE user_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
),
s AS (SELECT user_id, min(year) AS first_year, max(year) AS last_year, count(*) AS active_years FROM act GROUP BY 1)
SELECT user_id, first_year, last_year, active_years, CAST(last_year - first_year + 1 - active_years AS BIGINT) AS gap_years FROM s WHERE last_year - first_year + 1 - active_years > 0
