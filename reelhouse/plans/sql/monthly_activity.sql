-- Per calendar month activity.
WITH e AS (
    SELECT strftime(make_timestamp(rating_time * 1000000), '%Y-%m') AS month, user_id, rating, 1 AS is_rating FROM ratings WHERE rating_time IS NOT NULL
    UNION ALL
    SELECT strftime(make_timestamp(tag_time * 1000000), '%Y-%m'), user_id, NULL, 0 FROM tags WHERE tag_time IS NOT NULL)
SELECT month, CAST(sum(is_rating) AS BIGINT) AS ratings_cnt, CAST(sum(1 - is_rating) AS BIGINT) AS tags_cnt,
       count(DISTINCT user_id) AS active_users,
       CASE WHEN count(rating) > 0 THEN (CASE WHEN sum(CAST(round(rating * 1000000) AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((abs(sum(CAST(round(rating * 1000000) AS HUGEINT))) * 2 + count(rating) * 10000) // (count(rating) * 20000)) / 100.0 END AS avg_rating
FROM e GROUP BY month
