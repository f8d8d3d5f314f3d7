-- Rows, unusable rows and repeated events per UTC load day, with the days since the delivery before.
WITH r AS (
    SELECT CAST(loaded_at AS DATE) AS load_day,
           user_id IS NULL OR movie_id IS NULL OR rating IS NULL
               OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
               OR rating_time IS NULL OR rating_time > CAST(floor(epoch(loaded_at)) AS BIGINT) AS bad,
           row_number() OVER (PARTITION BY user_id, movie_id, rating, rating_time ORDER BY loaded_at) AS copy
    FROM ratings),
t AS (
    SELECT CAST(loaded_at AS DATE) AS load_day,
           user_id IS NULL OR movie_id IS NULL OR tag IS NULL
               OR regexp_full_match(tag, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
               OR tag_time IS NULL OR tag_time > CAST(floor(epoch(loaded_at)) AS BIGINT) AS bad,
           row_number() OVER (PARTITION BY user_id, movie_id, tag, tag_time ORDER BY loaded_at) AS copy
    FROM tags),
feeds AS (
    SELECT load_day, 1 AS r, 0 AS t, bad, copy FROM r
    UNION ALL
    SELECT load_day, 0, 1, bad, copy FROM t)
SELECT load_day,
       CAST(sum(r) AS BIGINT) AS ratings_cnt,
       CAST(sum(t) AS BIGINT) AS tags_cnt,
       count(*) FILTER (WHERE bad AND r = 1) AS bad_ratings,
       count(*) FILTER (WHERE bad AND t = 1) AS bad_tags,
       count(*) FILTER (WHERE copy > 1 AND r = 1) AS repeated_ratings,
       count(*) FILTER (WHERE copy > 1 AND t = 1) AS repeated_tags,
       CAST(load_day - lag(load_day) OVER (ORDER BY load_day) AS INTEGER) AS days_since_previous
FROM feeds
GROUP BY load_day
