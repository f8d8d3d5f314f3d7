-- Tag activity per year.
WITH d AS (SELECT user_id, tag, CAST(year(make_timestamp(tag_time * 1000000)) AS INTEGER) AS year FROM tags WHERE tag_time IS NOT NULL),
p AS (SELECT year, count(*) AS tags_cnt, count(DISTINCT tag) AS distinct_tags, count(DISTINCT user_id) AS tagging_users FROM d GROUP BY year),
f AS (SELECT year, count(*) AS new_tags FROM (SELECT tag, min(year) AS year FROM d WHERE tag IS NOT NULL GROUP BY tag) t GROUP BY year)
SELECT p.year, p.tags_cnt, p.distinct_tags, coalesce(f.new_tags, 0) AS new_tags, p.tagging_users FROM p LEFT JOIN f ON p.year = f.year
