-- Active movie ids missing from the catalog.
WITH r AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1),
t AS (SELECT movie_id, count(*) AS n FROM tags WHERE movie_id IS NOT NULL GROUP BY 1)
SELECT coalesce(r.movie_id, t.movie_id) AS movie_id, coalesce(r.n, 0) AS ratings_cnt, coalesce(t.n, 0) AS tags_cnt,
       coalesce(r.movie_id, t.movie_id) IN (SELECT movie_id FROM links) AS in_links
FROM r FULL OUTER JOIN t ON r.movie_id = t.movie_id
WHERE coalesce(r.movie_id, t.movie_id) NOT IN (SELECT movie_id FROM movies)
