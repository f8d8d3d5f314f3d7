-- Per user and genre ratings and mean.
WITH dg AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT r.user_id, dg.genre, count(*) AS ratings_cnt,
       CASE WHEN count(r.rating) > 0 THEN (CASE WHEN sum(CAST(round(r.rating * 1000000) AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((abs(sum(CAST(round(r.rating * 1000000) AS HUGEINT))) * 2 + count(r.rating) * 10000) // (count(r.rating) * 20000)) / 100.0 END AS avg_rating,
       max(r.rating_time) AS last_rating_time
FROM ratings r JOIN dg ON r.movie_id = dg.movie_id
WHERE r.user_id IS NOT NULL AND r.rating IS NOT NULL
GROUP BY 1, 2
