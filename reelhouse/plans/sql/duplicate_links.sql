-- Movies without exactly one link row, and links outside the catalog.
WITH l AS (SELECT movie_id, count(*) AS link_rows, count(DISTINCT (imdb_id, tmdb_id)) AS distinct_links FROM links GROUP BY movie_id),
b AS (SELECT coalesce(m.movie_id, l.movie_id) AS movie_id, coalesce(l.link_rows, 0) AS link_rows, coalesce(l.distinct_links, 0) AS distinct_links, m.movie_id IS NOT NULL AS in_catalog
       FROM movies m FULL OUTER JOIN l ON m.movie_id = l.movie_id)
SELECT * FROM b WHERE (in_catalog AND link_rows <> 1) OR NOT in_catalog
