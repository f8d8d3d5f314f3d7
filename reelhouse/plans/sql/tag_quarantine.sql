-- Tag rows breaking a rule, with the first rule broken.
SELECT * FROM (
    SELECT user_id, movie_id, tag, tag_time, loaded_at,
           CASE WHEN user_id IS NULL THEN 'null_user'
                WHEN movie_id IS NULL THEN 'null_movie'
                WHEN tag IS NULL THEN 'null_tag'
                WHEN regexp_full_match(tag, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'blank_tag'
                WHEN tag_time IS NULL THEN 'null_time'
                WHEN tag_time > CAST(floor(epoch(loaded_at)) AS BIGINT) THEN 'time_after_load' END AS reason
    FROM tags) q
WHERE reason IS NOT NULL
