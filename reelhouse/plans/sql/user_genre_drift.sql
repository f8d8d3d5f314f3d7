-- Most rated genre in a user's first and latest rating year.
WITH dg AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
c AS (SELECT r.user_id, CAST(year(make_timestamp(r.rating_time * 1000000)) AS INTEGER) AS year, dg.genre, count(*) AS n
       FROM ratings r JOIN dg ON r.movie_id = dg.movie_id
       WHERE r.user_id IS NOT NULL AND r.rating_time IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, min(year) OVER (PARTITION BY user_id) AS fy, max(year) OVER (PARTITION BY user_id) AS ly FROM c),
f AS (SELECT user_id, year, genre, n, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS rk FROM s WHERE year = fy),
l AS (SELECT user_id, year, genre, n, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS rk FROM s WHERE year = ly)
SELECT f.user_id, f.year AS first_year, f.genre AS first_genre, f.n AS first_genre_ratings,
       l.year AS last_year, l.genre AS last_genre, l.n AS last_genre_ratings
FROM f JOIN l ON f.user_id = l.user_id WHERE f.rk = 1 AND l.rk = 1
