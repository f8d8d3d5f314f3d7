-- Movie dimension with leniently parsed external ids.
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
SELECT movie_id, title, imdb_id, tmdb_id, genres FROM dim
