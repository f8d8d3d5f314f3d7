-- Ten most used tags per genre.
WITH dg AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
g AS (SELECT dg.genre, t.tag, count(*) AS uses, count(DISTINCT t.movie_id) AS movies
       FROM tags t JOIN dg ON t.movie_id = dg.movie_id WHERE t.tag IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY uses DESC, tag) AS INTEGER) AS rank FROM g)
SELECT genre, rank, tag, uses, movies FROM rk WHERE rank <= 10
