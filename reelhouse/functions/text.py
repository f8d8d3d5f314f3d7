"""Text helpers: labels, id parsing and tag normal forms."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.types import StringType

ITEM_SEP = " | "

# The fixed genre vocabulary of the catalog and the marker for a movie
# without genres, which must stand alone.
GENRES = (
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)
NO_GENRES = "(no genres listed)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value: Column | str) -> Column:
    """A rating as its shortest decimal text with at least one decimal (4.0, 2.25, 0.0001), never with an exponent."""
    text = _col(value).cast("string")
    part = lambda i: F.regexp_extract(text, "^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$", i)
    digits, power = F.concat(part(2), F.regexp_replace(part(3), "^0$", "")), part(4).cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    large = F.concat(whole, F.lit("."), F.coalesce(F.nullif(F.substring(digits, power + 2, F.lit(20)), F.lit("")), F.lit("0")))
    return F.when(text.contains("E"), F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(text)


def count_label(value_text_col: Column, n: Column) -> Column:
    """'value(n)'; NULL when any part is NULL."""
    return F.concat(value_text_col, F.lit("("), n.cast("string"), F.lit(")"))


def trimmed(text: Column | str) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_id(text: Column | str) -> Column:
    """Lenient integer id: surrounding white space ignored, leading zeros
    dropped, anything else not made of digits (or too large) gives NULL."""
    t = trimmed(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def id_parses(text: Column | str) -> Column:
    """True when the text is ASCII digits after trimming and fits 64 bits."""
    return parse_id(text).isNotNull()


def lenient_long(c: Column | str, source_type: str) -> Column:
    """Cast to bigint; strings are trimmed and unparsable text becomes NULL."""
    c = _col(c)
    if source_type == "string":
        return trimmed(c).try_cast("bigint")
    return c.try_cast("bigint")


def lenient_double(c: Column | str, source_type: str) -> Column:
    """Cast to double; of strings only plain decimal numbers count, others become NULL."""
    c = _col(c)
    if source_type == "string":
        text = trimmed(c)
        return F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), text.try_cast("double"))
    return c.try_cast("double")


def split_items(genres: Column | str) -> Column:
    """Split a packed genre list at each literal '|', keeping every item as is."""
    return F.split(_col(genres), r"[|]", -1)


def _normal_forms(tags: pd.Series) -> pd.Series:
    def one(t):
        if not isinstance(t, str):
            return None
        folded = " ".join(unicodedata.normalize("NFKC", t).lower().split())
        return folded or None

    return tags.map(one)


# Ship the normaliser by value so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

normal_tag = F.pandas_udf(_normal_forms, StringType())
normal_tag.__doc__ = """Tag normal form: NFKC, full lower case, trimmed, inner white-space runs
collapsed to one space; NULL when nothing is left.  Spark has no Unicode
normalisation function, so this is an Arrow-batched pandas UDF; apply it to
distinct tags, not to every row."""
