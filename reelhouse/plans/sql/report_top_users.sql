-- Hundred users with the most ratings.
WITH uy0_r AS (
    SELECT CAST(year(make_timestamp(rating_time * 1000000)) AS INTEGER) AS year, user_id, count(*) AS ratings_cnt, count(rating) AS rated,
           sum(CAST(round(rating * 1000000) AS HUGEINT)) AS s,
           min(rating_time) AS min_rating_time, max(rating_time) AS max_rating_time
    FROM ratings GROUP BY 1, 2
),
uy0_t AS (
    SELECT CAST(year(make_timestamp(tag_time * 1000000)) AS INTEGER) AS year, user_id, count(*) AS tags_cnt,
           min(tag_time) AS min_tag_time, max(tag_time) AS max_tag_time
    FROM tags GROUP BY 1, 2
),
uy0 AS (
    SELECT coalesce(r.year, t.year) AS year, coalesce(r.user_id, t.user_id) AS user_id,
           coalesce(r.ratings_cnt, 0) AS ratings_cnt,
           coalesce(CASE WHEN r.rated > 0 THEN (CASE WHEN r.s < 0 THEN -1 ELSE 1 END) * ((abs(r.s) * 2 + r.rated * 10000) // (r.rated * 20000)) / 100.0 END, 0.0) AS avg_ratings,
           r.min_rating_time, r.max_rating_time,
           coalesce(t.tags_cnt, 0) AS tags_cnt, t.min_tag_time, t.max_tag_time
    FROM uy0_r r FULL OUTER JOIN uy0_t t ON r.year = t.year AND r.user_id = t.user_id
),
uy AS (
    SELECT row_number() OVER (PARTITION BY user_id ORDER BY year DESC NULLS LAST, (ratings_cnt > 0) DESC, tags_cnt DESC) AS last_i_year, *
    FROM uy0
),
up AS (
    SELECT user_id, count(*) AS user_years_n,
           CASE WHEN sum(ratings_cnt) > 0 THEN (CASE WHEN sum(CAST(round(avg_ratings * 100) AS BIGINT) * ratings_cnt) < 0 THEN -1 ELSE 1 END) * ((abs(sum(CAST(round(avg_ratings * 100) AS BIGINT) * ratings_cnt)) * 2 + sum(ratings_cnt)) // (sum(ratings_cnt) * 2)) / 100.0 END AS user_avg_ratings,
           coalesce(sum(ratings_cnt), 0) AS user_ratings_cnt_all,
           coalesce(sum(CASE WHEN last_i_year = 1 THEN ratings_cnt ELSE 0 END), 0) AS user_ratings_cnt_last1year,
           coalesce(sum(CASE WHEN last_i_year <= 3 THEN ratings_cnt ELSE 0 END), 0) AS user_ratings_cnt_last3year,
           coalesce(strftime(make_timestamp(min(min_rating_time) * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS user_min_rating_time, coalesce(strftime(make_timestamp(max(max_rating_time) * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS user_max_rating_time,
           coalesce(sum(tags_cnt), 0) AS user_tags_cnt_all,
           coalesce(sum(CASE WHEN last_i_year = 1 THEN tags_cnt ELSE 0 END), 0) AS user_tags_cnt_last1year,
           coalesce(sum(CASE WHEN last_i_year <= 3 THEN tags_cnt ELSE 0 END), 0) AS user_tags_cnt_last3year,
           coalesce(strftime(make_timestamp(min(min_tag_time) * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS user_min_tag_time, coalesce(strftime(make_timestamp(max(max_tag_time) * 1000000), '%Y-%m-%d %H:%M:%S'), '-') AS user_max_tag_time
    FROM uy GROUP BY user_id
),
top AS (SELECT * FROM up ORDER BY user_ratings_cnt_all DESC, user_id ASC NULLS FIRST LIMIT 100)
SELECT user_id, user_avg_ratings, user_max_rating_time AS user_last_rating_time, user_ratings_cnt_all,
       user_ratings_cnt_last1year, user_ratings_cnt_last3year, user_max_tag_time AS user_last_tag_time,
       user_tags_cnt_all, user_tags_cnt_last1year, user_tags_cnt_last3year FROM top
