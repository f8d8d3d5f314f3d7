"""Conversion of reports to the serving database's column types.

Bounded text columns are checked, never cut: a value longer than its
declared width makes the conversion fail with an error naming the report
and column.  '-' and other unparsable times become NULL date-times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared widths of bounded text columns in the serving tables.
TEXT_WIDTHS = {
    "report_genre_counts": {"genre": 20},
    "report_top_movies": {"title": 200, "genres": 200, "movie_ratings_dist": 200},
}

# Column types for the serving tables when Spark creates them over JDBC.
# Date-times are left to the database's dialect: MySQL's is DATETIME, while its
# TIMESTAMP ends in 2038.
CREATE_TYPES = {
    "report_year_ratings": None,
    "report_genre_counts": "genre CHAR(20)",
    "report_top_movies": "title CHAR(200), genres CHAR(200), movie_ratings_dist VARCHAR(200)",
    "report_year_users": None,
    "report_year_user_status": None,
    "report_top_users": None,
}


def _bounded(report: str, name: str, width: int) -> Column:
    c = F.col(name)
    return F.when(
        F.length(c) > width,
        F.raise_error(F.lit(f"{report}.{name} is longer than {width} characters")),
    ).otherwise(c).alias(name)


def _checked(df: DataFrame, report: str) -> DataFrame:
    widths = TEXT_WIDTHS.get(report, {})
    return df.select(*[_bounded(report, c, widths[c]) if c in widths else F.col(c) for c in df.columns])


def date_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (or 'yyyy-MM-dd') text as timestamp_ntz; NULL when unparsable."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")),
    ).cast("timestamp_ntz")


def serving_year_ratings(report: DataFrame) -> DataFrame:
    """Year label becomes a date-time at midnight on 1 January."""
    return report.withColumn("year", date_time(F.col("year")))


def serving_year_users(report: DataFrame) -> DataFrame:
    """Year label becomes a date-time at midnight on 1 January."""
    return report.withColumn("year", date_time(F.col("year")))


def serving_year_user_status(report: DataFrame) -> DataFrame:
    """Year digits become a 32-bit integer."""
    return report.withColumn("year", F.col("year").try_cast("int"))


def serving_genre_counts(report: DataFrame) -> DataFrame:
    """Genre checked against its 20-character width."""
    return _checked(report, "report_genre_counts")


def serving_top_movies(report: DataFrame) -> DataFrame:
    """Title, genres and histogram checked against their 200-character widths."""
    return _checked(report, "report_top_movies")


def serving_top_users(report: DataFrame) -> DataFrame:
    """Last activity times become date-times; '-' becomes NULL."""
    return report.withColumn("user_last_rating_time", date_time(F.col("user_last_rating_time"))).withColumn(
        "user_last_tag_time", date_time(F.col("user_last_tag_time"))
    )


SERVING = {
    "report_year_ratings": serving_year_ratings,
    "report_genre_counts": serving_genre_counts,
    "report_top_movies": serving_top_movies,
    "report_year_users": serving_year_users,
    "report_year_user_status": serving_year_user_status,
    "report_top_users": serving_top_users,
}


def serving_conform(report: DataFrame, name: str) -> DataFrame:
    """Convert the named report to its serving types."""
    return SERVING[name](report)
