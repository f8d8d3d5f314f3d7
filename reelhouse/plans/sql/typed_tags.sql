-- Typed tag fact: every row, tag text untouched.
SELECT user_id, movie_id, tag, tag_time FROM tags
