-- Event year against load year.
SELECT source, event_year, load_year, count(*) AS rows FROM (
    SELECT 'rating' AS source, CAST(year(make_timestamp(rating_time * 1000000)) AS INTEGER) AS event_year, CAST(year(timezone('UTC', loaded_at)) AS INTEGER) AS load_year FROM ratings
    UNION ALL
    SELECT 'tag', CAST(year(make_timestamp(tag_time * 1000000)) AS INTEGER), CAST(year(timezone('UTC', loaded_at)) AS INTEGER) FROM tags) e
GROUP BY 1, 2, 3
