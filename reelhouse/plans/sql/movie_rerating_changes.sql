-- Re-rating users and mean rating change per movie.
WITH r AS (SELECT *,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_time, loaded_at, rating) AS a,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_time DESC, loaded_at DESC, rating DESC) AS z
       FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rating_time IS NOT NULL),
p AS (SELECT movie_id, user_id, count(DISTINCT rating_time) AS times,
              max(CASE WHEN a = 1 THEN rating END) AS first_rating, max(CASE WHEN z = 1 THEN rating END) AS last_rating
       FROM r GROUP BY movie_id, user_id),
d AS (SELECT movie_id, CAST(round(last_rating * 1000000) AS HUGEINT) - CAST(round(first_rating * 1000000) AS HUGEINT) AS delta FROM p WHERE times >= 2)
SELECT movie_id, count(*) AS rerated_users, count(*) FILTER (WHERE delta <> 0) AS changed_users,
       CASE WHEN count(*) > 0 THEN (CASE WHEN sum(delta) < 0 THEN -1 ELSE 1 END) * ((abs(sum(delta)) * 2 + count(*) * 10000) // (count(*) * 20000)) / 100.0 END AS avg_change
FROM d GROUP BY movie_id
