-- Current rating per user and movie.
WITH rk AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_time DESC NULLS LAST, loaded_at DESC, rating DESC NULLS LAST) AS rn
       FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT user_id, movie_id, rating, rating_time, loaded_at FROM rk WHERE rn = 1
