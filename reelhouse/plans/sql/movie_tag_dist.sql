-- Tag frequency text per movie.
WITH td_c AS (SELECT movie_id, tag, count(*) AS n FROM tags GROUP BY 1, 2),
td AS (
    SELECT movie_id,
           coalesce(string_agg(CASE WHEN tag IS NOT NULL THEN tag || '(' || CAST(n AS VARCHAR) || ')' END, ' | ' ORDER BY n DESC, tag), '') AS movie_tags_dist
    FROM td_c GROUP BY movie_id
)
SELECT * FROM td
