-- Rating values per year.
WITH c AS (SELECT CAST(year(make_timestamp(rating_time * 1000000)) AS INTEGER) AS year, rating, count(*) AS rows FROM ratings GROUP BY 1, 2)
SELECT year, rating, rows, rows / sum(rows) OVER (PARTITION BY year) AS share FROM c
