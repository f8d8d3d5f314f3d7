-- Single-stage rating statistics per movie.
SELECT movie_id, count(*) AS ratings_cnt, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, count(DISTINCT user_id) AS raters
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
