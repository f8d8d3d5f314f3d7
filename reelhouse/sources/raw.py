"""Raw layer: delivered CSV files loaded as text, bound by position.

A delivery is read with every field as a nullable string; header names are
ignored and columns bind by position to the raw layout.  Loads append, so a
file delivered twice doubles its rows; the source file is left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelhouse.sources.warehouse import Warehouse

# Positional column names of each delivered file, with their meaning.
RAW_LAYOUTS = {
    "ratings": {"userId": "who rated", "movieId": "movie that was rated", "rating": "stars, 0.5 to 5.0", "times": "epoch seconds"},
    "tags": {"userId": "who tagged", "movieId": "movie that was tagged", "tag": "free text tag", "times": "epoch seconds"},
    "movies": {"movieId": "number of the movie in the catalog", "title": "title with release year", "genres": "genres joined by |"},
    "links": {"movieId": "number of the movie in the catalog", "imdbId": "IMDb id text", "tmdbId": "TMDB id text"},
}
RAW_COMMENTS = {
    "ratings": "rating events as delivered",
    "tags": "tag events as delivered",
    "movies": "movie catalog as delivered",
    "links": "external movie ids as delivered",
}
#: Feeds whose quoted texts may hold line breaks.
FREE_TEXT = ("tags", "movies")


def raw_schema(name: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in RAW_LAYOUTS[name]])


def has_broken_lines(spark, path: str, escape: str = '"') -> bool:
    """Whether any quoted field of a delivery goes on after a line break, which leaves a line with an odd number of quotes."""
    lines = spark.read.text(path).select(F.regexp_replace("value", r"\\.", "").alias("value") if escape == "\\" else "value")
    return not lines.where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def read_delivery(
    spark, path: str, name: str, escape: str = '"', multiline: bool | None = None
) -> DataFrame:
    """Read one delivered file (or folder of files) of the named feed.

    ``escape`` is the character that escapes a quote inside a quoted field:
    '"' for doubled quotes (the default), or '\\\\' for backslash escapes.
    ``multiline`` allows line breaks inside quoted fields; such files cannot
    be split, so each is read by one task.  By default the free-text feeds are
    searched for such line breaks first, and split if they have none.  Empty
    fields, quoted or not, read as NULL.
    """
    if multiline is None:
        multiline = name in FREE_TEXT and has_broken_lines(spark, path, escape)
    df = spark.read.csv(
        path,
        schema=raw_schema(name),
        header=True,
        enforceSchema=True,
        sep=",",
        quote='"',
        escape=escape,
        multiLine=multiline,
        mode="PERMISSIVE",
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in RAW_LAYOUTS[name]])


def register_raw(warehouse: Warehouse, *names: str) -> None:
    """Make the raw tables ``names``, empty and with their comments, if missing."""
    draft = warehouse.standing()
    missing = [name for name in names if name not in draft.tables]
    for name in missing:
        draft.replace("ods", name, warehouse.spark.createDataFrame([], raw_schema(name)), RAW_COMMENTS[name], RAW_LAYOUTS[name])
    if missing:
        warehouse.keep(draft)


def load_raw(
    warehouse: Warehouse, name: str, path: str, escape: str = '"', multiline: bool | None = None
) -> DataFrame:
    """Append a delivery to the raw table ``name`` (created if missing) and
    return the raw table."""
    if name not in RAW_LAYOUTS:
        raise ValueError(f"unknown raw feed {name!r}")
    register_raw(warehouse, name)
    warehouse.append(name, read_delivery(warehouse.spark, path, name, escape, multiline))
    return warehouse.read("ods", name)
