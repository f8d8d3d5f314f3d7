-- Rating events delivered more than once.
SELECT user_id, movie_id, rating, rating_time, count(*) AS copies, count(DISTINCT loaded_at) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ratings GROUP BY user_id, movie_id, rating, rating_time HAVING count(*) >= 2
