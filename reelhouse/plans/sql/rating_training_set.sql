-- Every usable rating event with what was known about its user and movie at a smaller time.
WITH rated AS (
    SELECT DISTINCT user_id, movie_id, rating, rating_time FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
      AND rating_time <= CAST(floor(epoch(loaded_at)) AS BIGINT)
),
tagged AS (
    SELECT DISTINCT user_id, movie_id, tag, tag_time FROM tags
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT regexp_full_match(tag, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
      AND tag_time <= CAST(floor(epoch(loaded_at)) AS BIGINT)
),
tag_times AS (
    SELECT movie_id, tag_time, min(tag) AS tag, sum(count(*)) OVER (PARTITION BY movie_id ORDER BY tag_time) AS so_far
    FROM tagged GROUP BY movie_id, tag_time
)
SELECT r.user_id, r.movie_id, r.rating, r.rating_time,
       count(*) OVER u AS user_ratings, avg(r.rating) OVER u AS user_mean,
       count(*) OVER m AS movie_ratings, avg(r.rating) OVER m AS movie_mean,
       CAST(coalesce(t.so_far, 0) AS BIGINT) AS movie_tags, t.tag AS last_tag
FROM rated r ASOF LEFT JOIN tag_times t ON r.movie_id = t.movie_id AND r.rating_time > t.tag_time
WINDOW u AS (PARTITION BY r.user_id ORDER BY r.rating_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY r.movie_id ORDER BY r.rating_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
