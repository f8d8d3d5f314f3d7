-- Movies first rated per year.
WITH f AS (SELECT movie_id, min(CAST(year(make_timestamp(rating_time * 1000000)) AS INTEGER)) AS year FROM ratings WHERE movie_id IS NOT NULL AND rating_time IS NOT NULL GROUP BY 1),
n AS (SELECT year, count(*) AS new_movies FROM f GROUP BY 1)
SELECT year, new_movies, sum(new_movies) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_movies FROM n
