-- External page URLs per movie-dimension row.
WITH lk AS (
    SELECT movie_id,
           CASE WHEN regexp_full_match(regexp_replace(imdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS imdb_id,
           CASE WHEN regexp_full_match(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS tmdb_id
    FROM links
),
dim AS (
    SELECT m.movie_id, m.title, lk.imdb_id, lk.tmdb_id, m.genres
    FROM movies m LEFT JOIN lk ON m.movie_id = lk.movie_id
)
SELECT movie_id, title,
       CASE WHEN imdb_id IS NOT NULL THEN 'https://www.imdb.com/title/tt' || CASE WHEN length(CAST(imdb_id AS VARCHAR)) >= 7 THEN CAST(imdb_id AS VARCHAR) ELSE lpad(CAST(imdb_id AS VARCHAR), 7, '0') END END AS imdb_url,
       CASE WHEN tmdb_id IS NOT NULL THEN 'https://www.themoviedb.org/movie/' || CAST(tmdb_id AS VARCHAR) END AS tmdb_url
FROM dim
