-- Catalog coverage per genre.
WITH dg AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
act AS (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL UNION SELECT movie_id FROM tags WHERE movie_id IS NOT NULL)
SELECT dg.genre, count(*) AS catalog_movies, count(act.movie_id) AS active_movies, count(*) - count(act.movie_id) AS idle_movies
FROM dg LEFT JOIN act ON dg.movie_id = act.movie_id GROUP BY dg.genre
