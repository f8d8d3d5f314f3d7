-- Link rows whose present ids fail the lenient cast.
SELECT * FROM (
    SELECT movie_id, imdb_id, tmdb_id,
           (imdb_id IS NULL OR (regexp_full_match(regexp_replace(imdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+') AND TRY_CAST(regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL)) AS imdb_ok,
           (tmdb_id IS NULL OR (regexp_full_match(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+') AND TRY_CAST(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL)) AS tmdb_ok
    FROM links) q
WHERE NOT imdb_ok OR NOT tmdb_ok
