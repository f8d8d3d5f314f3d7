-- All-time genre profile.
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
bridge AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
gp AS (
    SELECT b.genre, count(DISTINCT my.movie_id) AS genre_movies_cnt,
           CASE WHEN sum(my.ratings_cnt) > 0 THEN (CASE WHEN sum(CAST(round(my.avg_ratings * 100) AS BIGINT) * my.ratings_cnt) < 0 THEN -1 ELSE 1 END) * ((abs(sum(CAST(round(my.avg_ratings * 100) AS BIGINT) * my.ratings_cnt)) * 2 + sum(my.ratings_cnt)) // (sum(my.ratings_cnt) * 2)) / 100.0 END AS genre_avg_ratings,
           sum(my.ratings_cnt) AS genre_ratings_cnt,
           coalesce(strftime(make_timestamp(min(my.min_rating_time) * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS genre_min_rating_time, coalesce(strftime(make_timestamp(max(my.max_rating_time) * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS genre_max_rating_time,
           sum(my.tags_cnt) AS genre_tags_cnt,
           coalesce(strftime(make_timestamp(min(my.min_tag_time) * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS genre_min_tag_time, coalesce(strftime(make_timestamp(max(my.max_tag_time) * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS genre_max_tag_time
    FROM my LEFT JOIN bridge b ON my.movie_id = b.movie_id
    GROUP BY b.genre
)
SELECT * FROM gp
