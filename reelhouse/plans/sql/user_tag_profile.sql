-- Tagging profile per user.
SELECT user_id, count(*) AS tags_cnt, count(DISTINCT tag) AS distinct_tags, count(DISTINCT movie_id) AS tagged_movies,
       min(tag_time) AS first_tag_time, max(tag_time) AS last_tag_time
FROM tags WHERE user_id IS NOT NULL GROUP BY user_id
