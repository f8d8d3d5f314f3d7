-- Rating sessions per user, computed row by row.
WITH r AS (SELECT user_id, rating_time FROM ratings WHERE user_id IS NOT NULL AND rating_time IS NOT NULL),
s AS (SELECT user_id, rating_time,
              sum(CASE WHEN prev IS NULL OR rating_time - prev >= 3600 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY rating_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
       FROM (SELECT *, lag(rating_time) OVER (PARTITION BY user_id ORDER BY rating_time) AS prev FROM r) x)
SELECT user_id, CAST(session AS BIGINT) AS session, min(rating_time) AS session_start, max(rating_time) AS session_end,
       max(rating_time) - min(rating_time) AS duration_sec, count(*) AS ratings_cnt
FROM s GROUP BY user_id, session
