-- All-time movie profile.
WITH my_r AS (
    SELECT CAST(year(make_timestamp(rating_time * 1000000)) AS INTEGER) AS year, movie_id, count(*) AS ratings_cnt, count(rating) AS rated,
           sum(CAST(round(rating * 1000000) AS HUGEINT)) AS s,
           min(rating_time) AS min_rating_time, max(rating_time) AS max_rating_time
    FROM ratings GROUP BY 1, 2
),
my_t AS (
    SELECT CAST(year(make_timestamp(tag_time * 1000000)) AS INTEGER) AS year, movie_id, count(*) AS tags_cnt,
           min(tag_time) AS min_tag_time, max(tag_time) AS max_tag_time
    FROM tags GROUP BY 1, 2
),
my AS (
    SELECT coalesce(r.year, t.year) AS year, coalesce(r.movie_id, t.movie_id) AS movie_id,
           coalesce(r.ratings_cnt, 0) AS ratings_cnt,
           coalesce(CASE WHEN r.rated > 0 THEN (CASE WHEN r.s < 0 THEN -1 ELSE 1 END) * ((abs(r.s) * 2 + r.rated * 10000) // (r.rated * 20000)) / 100.0 END, 0.0) AS avg_ratings,
           r.min_rating_time, r.max_rating_time,
           coalesce(t.tags_cnt, 0) AS tags_cnt, t.min_tag_time, t.max_tag_time
    FROM my_r r FULL OUTER JOIN my_t t ON r.year = t.year AND r.movie_id = t.movie_id
),
rd_c AS (SELECT movie_id, rating, count(*) AS n FROM ratings GROUP BY 1, 2),
rd AS (
    SELECT movie_id,
           coalesce(string_agg(CASE WHEN rating IS NOT NULL THEN CAST(rating AS VARCHAR) || '(' || CAST(n AS VARCHAR) || ')' END, ' | ' ORDER BY rating), '') AS movie_ratings_dist
    FROM rd_c GROUP BY movie_id
),
td_c AS (SELECT movie_id, tag, count(*) AS n FROM tags GROUP BY 1, 2),
td AS (
    SELECT movie_id,
           coalesce(string_agg(CASE WHEN tag IS NOT NULL THEN tag || '(' || CAST(n AS VARCHAR) || ')' END, ' | ' ORDER BY n DESC, tag), '') AS movie_tags_dist
    FROM td_c GROUP BY movie_id
),
mp0 AS (
    SELECT movie_id,
           coalesce(CASE WHEN sum(ratings_cnt) > 0 THEN (CASE WHEN sum(CAST(round(avg_ratings * 100) AS BIGINT) * ratings_cnt) < 0 THEN -1 ELSE 1 END) * ((abs(sum(CAST(round(avg_ratings * 100) AS BIGINT) * ratings_cnt)) * 2 + sum(ratings_cnt)) // (sum(ratings_cnt) * 2)) / 100.0 END, 0.0) AS movie_avg_ratings,
           coalesce(sum(ratings_cnt), 0) AS movie_ratings_cnt,
           min(min_rating_time) AS min_r, max(max_rating_time) AS max_r,
           coalesce(sum(tags_cnt), 0) AS movie_tags_cnt,
           min(min_tag_time) AS min_t, max(max_tag_time) AS max_t
    FROM my GROUP BY movie_id
),
mp AS (
    SELECT mp0.movie_id, movie_avg_ratings, movie_ratings_cnt,
           coalesce(rd.movie_ratings_dist, '-') AS movie_ratings_dist,
           coalesce(strftime(make_timestamp(min_r * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS movie_min_rating_time, coalesce(strftime(make_timestamp(max_r * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS movie_max_rating_time,
           movie_tags_cnt, coalesce(td.movie_tags_dist, '-') AS movie_tags_dist,
           coalesce(strftime(make_timestamp(min_t * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS movie_min_tag_time, coalesce(strftime(make_timestamp(max_t * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS movie_max_tag_time
    FROM mp0 LEFT JOIN rd ON mp0.movie_id = rd.movie_id LEFT JOIN td ON mp0.movie_id = td.movie_id
)
SELECT * FROM mp
