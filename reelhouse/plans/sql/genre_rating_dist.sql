-- Rating histogram per genre.
WITH dg AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
g AS (SELECT dg.genre, r.rating, count(*) AS n FROM ratings r JOIN dg ON r.movie_id = dg.movie_id GROUP BY 1, 2)
SELECT genre, CAST(sum(n) AS BIGINT) AS ratings_cnt,
       coalesce(string_agg(CASE WHEN rating IS NOT NULL THEN CAST(rating AS VARCHAR) || '(' || CAST(n AS VARCHAR) || ')' END, ' | ' ORDER BY rating), '') AS genre_ratings_dist
FROM g GROUP BY genre
