-- Bridge rows of the smallest catalog movie id.
WITH bridge AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT movie_id, genre FROM bridge WHERE movie_id = (SELECT min(movie_id) FROM movies)
