-- Movies failing the genre vocabulary.
SELECT * FROM (
    SELECT movie_id, genres,
           CASE WHEN genres IS NULL THEN 'null_genres'
                WHEN len(list_filter(string_split(genres, '|'), lambda x: NOT list_contains(['Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western', '(no genres listed)'], x))) > 0 THEN 'unknown_genre'
                WHEN list_contains(string_split(genres, '|'), '(no genres listed)') AND len(string_split(genres, '|')) > 1 THEN 'marker_not_alone'
                WHEN len(list_distinct(string_split(genres, '|'))) < len(string_split(genres, '|')) THEN 'repeated_genre' END AS problem
    FROM movies) q
WHERE problem IS NOT NULL
