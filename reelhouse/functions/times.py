"""Epoch-second helpers.  All of them assume the session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, between which
# Spark's date functions apply directly.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799
# The calendar repeats every 400 years.
CYCLE_YEARS, CYCLE_SECONDS = 400, 146_097 * 86_400

MISSING = "-"
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(t: Column) -> Column:
    return t.between(FIRST_SECOND, LAST_SECOND)


def _same_day_in_range(t: Column) -> Column:
    """The time moved by whole calendar cycles into years 1970 to 2369."""
    return F.timestamp_seconds(F.pmod(t, F.lit(CYCLE_SECONDS)))


def epoch_year(seconds: Column | str) -> Column:
    """Calendar year (int) of an epoch-second time; NULL for NULL.

    Times delivered in a wrong unit keep their real, far-off year, so that
    their rows are counted; a year beyond 32 bits is NULL.
    """
    t = _col(seconds)
    far = F.year(_same_day_in_range(t)) + F.floor(t / CYCLE_SECONDS) * CYCLE_YEARS
    return F.when(_in_range(t), F.year(F.timestamp_seconds(t))).otherwise(far.try_cast("int"))


def _far_text(t: Column, rest: str) -> Column:
    return F.concat(epoch_year(t).cast("string"), F.date_format(_same_day_in_range(t), rest))


def epoch_month(seconds: Column | str) -> Column:
    """'yyyy-MM' label of an epoch-second time; NULL for NULL."""
    t = _col(seconds)
    return F.when(_in_range(t), F.date_format(F.timestamp_seconds(t), "yyyy-MM")).otherwise(_far_text(t, "-MM"))


def epoch_text(seconds: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of an epoch-second time, '-' when missing."""
    t = _col(seconds)
    return F.coalesce(F.when(_in_range(t), F.from_unixtime(t, TEXT_FORMAT)).otherwise(_far_text(t, "-MM-dd HH:mm:ss")), F.lit(MISSING))


def timestamp_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp column."""
    return F.year(_col(ts))


def timestamp_seconds_of(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp column."""
    return F.unix_seconds(_col(ts))


def year_label(year: Column | str) -> Column:
    """'YYYY-01-01', the year as a date label for a time axis; NULL for NULL."""
    return F.concat(_col(year).cast("string"), F.lit("-01-01"))


def year_digits(year: Column | str) -> Column:
    """The year as plain digits; NULL for NULL."""
    return _col(year).cast("string")


def load_day(ts: Column | str) -> Column:
    """UTC calendar day of a delivery timestamp, which identifies a delivery."""
    return F.to_date(_col(ts))
