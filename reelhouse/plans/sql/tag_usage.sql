-- Tag vocabulary.
SELECT tag, count(*) AS uses, count(DISTINCT movie_id) AS movies, count(DISTINCT user_id) AS users,
       min(tag_time) AS first_time, max(tag_time) AS last_time
FROM tags WHERE tag IS NOT NULL GROUP BY tag
