-- Rating histogram text per movie.
WITH rd_c AS (SELECT movie_id, rating, count(*) AS n FROM ratings GROUP BY 1, 2),
rd AS (
    SELECT movie_id,
           coalesce(string_agg(CASE WHEN rating IS NOT NULL THEN CAST(rating AS VARCHAR) || '(' || CAST(n AS VARCHAR) || ')' END, ' | ' ORDER BY rating), '') AS movie_ratings_dist
    FROM rd_c GROUP BY movie_id
)
SELECT * FROM rd
