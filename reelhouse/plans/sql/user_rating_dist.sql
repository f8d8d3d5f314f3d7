-- Rating histogram text per user.
WITH c AS (SELECT user_id, rating, count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, CAST(sum(n) AS BIGINT) AS ratings_cnt,
       coalesce(string_agg(CASE WHEN rating IS NOT NULL THEN CAST(rating AS VARCHAR) || '(' || CAST(n AS VARCHAR) || ')' END, ' | ' ORDER BY rating), '') AS user_ratings_dist
FROM c GROUP BY user_id
