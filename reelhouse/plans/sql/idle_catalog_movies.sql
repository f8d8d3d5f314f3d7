-- Catalog movies without activity.
SELECT movie_id, title, genres FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
  AND NOT EXISTS (SELECT 1 FROM tags t WHERE t.movie_id = m.movie_id)
