-- Counts reconciled across layers.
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
uy0_r AS (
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
),
ym AS (
    SELECT year, count(*) FILTER (WHERE ratings_cnt > 0) AS annual_rating_movies_cnt,
           sum(ratings_cnt) AS annual_ratings_cnt,
           sum(CAST(round(avg_ratings * 100) AS BIGINT) * ratings_cnt) AS h,
           count(*) FILTER (WHERE tags_cnt > 0) AS annual_tag_movies_cnt,
           sum(tags_cnt) AS annual_tags_cnt
    FROM my GROUP BY year
),
ymc AS (
    SELECT *, sum(annual_ratings_cnt) OVER w AS cumsum_ratings_cnt, sum(h) OVER w AS cum_h,
           sum(annual_tags_cnt) OVER w AS cumsum_tags_cnt
    FROM ym WINDOW w AS (ORDER BY year ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
yu AS (
    SELECT year, count(*) AS annual_users_cnt,
           count(*) FILTER (WHERE ratings_cnt > 0) AS annual_rating_users_cnt,
           count(*) FILTER (WHERE tags_cnt > 0) AS annual_tag_users_cnt
    FROM uy GROUP BY year
),
spans AS (SELECT user_id, min(year) AS fy, max(year) AS ly FROM uy GROUP BY user_id),
fu AS (SELECT fy AS year, count(*) AS n FROM spans WHERE fy IS NOT NULL GROUP BY fy),
lu AS (SELECT ly AS year, count(*) AS n FROM spans WHERE ly IS NOT NULL GROUP BY ly),
yp AS (
    SELECT m.year, m.annual_rating_movies_cnt, m.annual_ratings_cnt, m.cumsum_ratings_cnt,
           CASE WHEN m.annual_ratings_cnt > 0 THEN (CASE WHEN m.h < 0 THEN -1 ELSE 1 END) * ((abs(m.h) * 2 + m.annual_ratings_cnt) // (m.annual_ratings_cnt * 2)) / 100.0 END AS annual_avg_ratings,
           CASE WHEN m.cumsum_ratings_cnt > 0 THEN (CASE WHEN m.cum_h < 0 THEN -1 ELSE 1 END) * ((abs(m.cum_h) * 2 + m.cumsum_ratings_cnt) // (m.cumsum_ratings_cnt * 2)) / 100.0 END AS cumsum_avg_ratings,
           m.annual_tag_movies_cnt, m.annual_tags_cnt, m.cumsum_tags_cnt,
           u.annual_users_cnt, u.annual_rating_users_cnt,
           CASE WHEN u.annual_users_cnt > 0 THEN (CASE WHEN CAST(u.annual_rating_users_cnt AS HUGEINT) * 100 < 0 THEN -1 ELSE 1 END) * ((abs(CAST(u.annual_rating_users_cnt AS HUGEINT) * 100) * 2 + u.annual_users_cnt) // (u.annual_users_cnt * 2)) / 100.0 END AS annual_rating_users_percent,
           u.annual_tag_users_cnt,
           CASE WHEN u.annual_users_cnt > 0 THEN (CASE WHEN CAST(u.annual_tag_users_cnt AS HUGEINT) * 100 < 0 THEN -1 ELSE 1 END) * ((abs(CAST(u.annual_tag_users_cnt AS HUGEINT) * 100) * 2 + u.annual_users_cnt) // (u.annual_users_cnt * 2)) / 100.0 END AS annual_tag_users_percent,
           coalesce(fu.n, 0) AS first_use_users_cnt, coalesce(lu.n, 0) AS recent_use_users_cnt
    FROM ymc m LEFT JOIN yu u ON m.year = u.year LEFT JOIN fu ON m.year = fu.year LEFT JOIN lu ON m.year = lu.year
),
nr AS (SELECT count(*) AS n FROM ratings),
nt AS (SELECT count(*) AS n FROM tags),
ly AS (SELECT cumsum_ratings_cnt, cumsum_tags_cnt FROM yp WHERE year IS NOT NULL ORDER BY year DESC LIMIT 1),
c AS (
    SELECT 'ratings_in_movie_years' AS "check", (SELECT n FROM nr) AS expected, (SELECT CAST(sum(ratings_cnt) AS BIGINT) FROM my) AS actual
    UNION ALL SELECT 'ratings_in_user_years', (SELECT n FROM nr), (SELECT CAST(sum(ratings_cnt) AS BIGINT) FROM uy)
    UNION ALL SELECT 'tags_in_movie_years', (SELECT n FROM nt), (SELECT CAST(sum(tags_cnt) AS BIGINT) FROM my)
    UNION ALL SELECT 'tags_in_user_years', (SELECT n FROM nt), (SELECT CAST(sum(tags_cnt) AS BIGINT) FROM uy)
    UNION ALL SELECT 'ratings_in_users', (SELECT n FROM nr), (SELECT CAST(sum(user_ratings_cnt_all) AS BIGINT) FROM up)
    UNION ALL SELECT 'ratings_in_movies', (SELECT n FROM nr), (SELECT CAST(sum(movie_ratings_cnt) AS BIGINT) FROM mp)
    UNION ALL SELECT 'last_cumsum_ratings', (SELECT n FROM nr), (SELECT CAST(cumsum_ratings_cnt AS BIGINT) FROM ly)
    UNION ALL SELECT 'last_cumsum_tags', (SELECT n FROM nt), (SELECT CAST(cumsum_tags_cnt AS BIGINT) FROM ly))
SELECT "check", expected, actual, expected IS NOT DISTINCT FROM actual AS ok FROM c
