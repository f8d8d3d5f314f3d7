-- Rating rows breaking a rule, with the first rule broken.
SELECT * FROM (
    SELECT user_id, movie_id, rating, rating_time, loaded_at,
           CASE WHEN user_id IS NULL THEN 'null_user'
                WHEN movie_id IS NULL THEN 'null_movie'
                WHEN rating IS NULL THEN 'null_rating'
                WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
                WHEN rating_time IS NULL THEN 'null_time'
                WHEN rating_time > CAST(floor(epoch(loaded_at)) AS BIGINT) THEN 'time_after_load' END AS reason
    FROM ratings) q
WHERE reason IS NOT NULL
