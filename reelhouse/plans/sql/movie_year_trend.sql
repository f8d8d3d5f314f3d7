-- Year-over-year trend per movie.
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
rated AS (SELECT movie_id, year, ratings_cnt, avg_ratings FROM my WHERE year IS NOT NULL AND movie_id IS NOT NULL AND ratings_cnt > 0)
SELECT movie_id, year, ratings_cnt, avg_ratings,
       lag(year) OVER w AS prev_year,
       ratings_cnt - lag(ratings_cnt) OVER w AS ratings_change,
       (CAST(round(avg_ratings * 100) AS BIGINT) - lag(CAST(round(avg_ratings * 100) AS BIGINT)) OVER w) / 100.0 AS avg_change
FROM rated WINDOW w AS (PARTITION BY movie_id ORDER BY year)
