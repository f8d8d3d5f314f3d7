-- Exact median rating per movie.
SELECT movie_id, count(*) AS ratings_cnt, median(rating) AS median_rating
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
