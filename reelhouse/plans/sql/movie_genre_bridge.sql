-- One row per movie and genre list item.
WITH bridge AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT movie_id, genre FROM bridge
