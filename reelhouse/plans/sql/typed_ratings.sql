-- Typed rating fact: every row, loaded_at dropped.
SELECT user_id, movie_id, rating, rating_time FROM ratings
