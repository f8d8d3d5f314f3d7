"""Typed event facts: renamed, leniently cast, never filtered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import lenient_double, lenient_long

# Raw (positional) column names of each feed and their typed names.
RATING_COLUMNS = (("userId", "user_id"), ("movieId", "movie_id"), ("rating", "rating"), ("times", "rating_time"))
TAG_COLUMNS = (("userId", "user_id"), ("movieId", "movie_id"), ("tag", "tag"), ("times", "tag_time"))


def _source(df: DataFrame, raw: str, typed: str) -> tuple[str, str]:
    """The column to read (raw or already typed name) and its type."""
    types = dict(df.dtypes)
    name = raw if raw in types else typed
    return name, types[name]


def typed_ratings(raw: DataFrame) -> DataFrame:
    """Rating fact: one row per input row, ids and time as bigint, rating as
    double.  Accepts raw text rows (userId, movieId, rating, times) or typed
    rows; unparsable values become NULL and their rows stay."""
    cols = []
    for raw_name, typed_name in RATING_COLUMNS:
        name, dtype = _source(raw, raw_name, typed_name)
        cast = lenient_double if typed_name == "rating" else lenient_long
        cols.append(cast(F.col(name), dtype).alias(typed_name))
    return raw.select(*cols)


def typed_tags(raw: DataFrame) -> DataFrame:
    """Tag fact: one row per input row, ids and time as bigint, tag text
    exactly as delivered."""
    cols = []
    for raw_name, typed_name in TAG_COLUMNS:
        name, dtype = _source(raw, raw_name, typed_name)
        if typed_name == "tag":
            cols.append(F.col(name).cast("string").alias("tag"))
        else:
            cols.append(lenient_long(F.col(name), dtype).alias(typed_name))
    return raw.select(*cols)
