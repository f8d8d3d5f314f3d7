"""What the stored tables and their columns hold, as comments for the catalog."""

from __future__ import annotations

TABLES = {
    "typed_ratings": "Ratings as delivered, with types",
    "typed_tags": "Tags as delivered, with types",
    "movie_dimension": "Catalog movies with their external ids",
    "movie_genre_bridge": "One row per movie and genre",
    "movie_year_summary": "Ratings and tags per movie and year",
    "user_year_summary": "Ratings and tags per user and year",
    "movie_rating_dist": "How often each movie got each rating",
    "movie_tag_dist": "How often each movie got each tag",
    "user_profile": "All-time activity per user",
    "movie_profile": "All-time activity per active movie",
    "genre_profile": "All-time activity per genre",
    "year_profile": "Activity per year and up to it",
    "report_year_ratings": "Report: ratings per year",
    "report_genre_counts": "Report: activity per genre",
    "report_top_movies": "Report: the 10 most rated movies",
    "report_year_users": "Report: users per year",
    "report_year_user_status": "Report: first-time and last-seen users per year",
    "report_top_users": "Report: the 100 users with most ratings",
}

COLUMNS = {
    "user_id": "Who rated or tagged",
    "movie_id": "Number of the movie in the catalog",
    "rating": "Stars, 0.5 to 5",
    "rating_time": "When the rating was made, epoch seconds",
    "tag": "Tag text as written",
    "tag_time": "When the tag was set, epoch seconds",
    "loaded_at": "When the row's delivery landed",
    "title": "Movie title with its release year",
    "imdb_id": "First external id",
    "tmdb_id": "Second external id",
    "genres": "Genres of the movie, joined by |",
    "genre": "One of the movie's genres, or the marker of movies without any",
    "year": "Calendar year, UTC",
    "last_i_year": "1 for the user's latest active year, 2 for the one before, and so on",
    "movie_ratings_dist": "Rating values with their counts, ascending",
    "movie_tags_dist": "Tags with their counts, most frequent first",
    "user_years_n": "Years in which the user was active",
    "annual_rating_movies_cnt": "Movies rated in the year",
    "annual_tag_movies_cnt": "Movies tagged in the year",
    "annual_users_cnt": "Users active in the year",
    "annual_rating_users_cnt": "Users who rated in the year",
    "annual_rating_users_percent": "Share of active users who rated",
    "annual_tag_users_cnt": "Users who tagged in the year",
    "annual_tag_users_percent": "Share of active users who tagged",
    "first_use_users_cnt": "Users whose first active year this is",
    "recent_use_users_cnt": "Users whose latest active year this is",
    "user_last_rating_time": "The user's last rating",
    "user_last_tag_time": "The user's last tag",
    "genre_movies_cnt": "Active movies of the genre",
}

SUBJECTS = {"user": "of the user", "movie": "of the movie", "genre": "of the genre", "annual": "in the year", "cumsum": "up to the year"}
MEASURES = {
    "avg_ratings": "Mean rating",
    "min_rating_time": "First rating",
    "max_rating_time": "Last rating",
    "min_tag_time": "First tag",
    "max_tag_time": "Last tag",
    "ratings_cnt": "Number of ratings",
    "tags_cnt": "Number of tags",
}
SPANS = {"_all": "", "_last1year": ", latest active year", "_last3year": ", latest three active years"}


def column_comment(name: str) -> str:
    """The comment of a column; those of measures follow from the parts of their names."""
    if name in COLUMNS:
        return COLUMNS[name]
    span = next((s for s in SPANS if name.endswith(s)), "")
    measure = name.removesuffix(span)
    subject, _, rest = measure.partition("_")
    if subject in SUBJECTS and rest in MEASURES:
        return f"{MEASURES[rest]} {SUBJECTS[subject]}{SPANS.get(span, '')}"
    return MEASURES[measure]
