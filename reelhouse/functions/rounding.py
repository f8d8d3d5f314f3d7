"""Exact two-decimal means.

Reports show means rounded half away from zero to two decimals.  Rounding a
floating-point quotient is not exact (41/40 may land on either side of
1.025), so every mean here is computed in integers: ratings become whole
millionths of a star (exact for ratings with up to six decimals; the
domain is half stars), stored two-decimal means become whole hundredths, and
the rounded quotient comes from integer division.  Only the final
hundredths are divided by 100.0 for output.

Sums are 64-bit: a group would need about 10^12 ratings to overflow, and
an overflow raises an error rather than wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = 1_000_000
HUNDRED = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_units(rating: Column | str) -> Column:
    """A rating as a whole number of millionths of a star; NULL for NULL, NaN and infinity."""
    r = _col(rating)
    return F.when(F.abs(r) < float("inf"), F.round(r * UNITS).cast("long"))


def hundredths(mean: Column | str) -> Column:
    """A stored two-decimal mean as a whole number of hundredths."""
    return F.round(_col(mean) * HUNDRED).cast("long")


def int_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative integers or decimal(.., 0) values."""
    return F.call_function("div", a, b)


def round_half_away(num: Column, den: Column) -> Column:
    """num / den rounded to an integer, halves away from zero.

    ``num`` is a whole number (long or decimal(.., 0)); ``den`` is a whole
    number.  NULL when ``den`` is 0 or NULL.
    """
    den = den.cast("decimal(38,0)")
    mag = int_div(F.abs(num).cast("decimal(38,0)") * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -mag).otherwise(mag))


def r2_mean_of_units(units_sum: Column, count: Column) -> Column:
    """R2 of (sum of rating units / count) as a double; NULL when count is 0."""
    return round_half_away(units_sum, count * (UNITS // HUNDRED)) / 100.0


def r2_mean_of_hundredths(hundredth_sum: Column, count: Column) -> Column:
    """R2 of (sum of hundredths / count) as a double; NULL when count is 0."""
    return round_half_away(hundredth_sum, count) / 100.0


def r2_ratio(part: Column, whole: Column) -> Column:
    """R2 of part / whole for counts, e.g. a share of users; NULL if whole is 0."""
    return round_half_away(part.cast("decimal(38,0)") * HUNDRED, whole) / 100.0


def r2_mean(rating: Column | str) -> Column:
    """Aggregate: R2 of the mean of the finite values, NULL when there are none."""
    units = rating_units(rating)
    return r2_mean_of_units(F.sum(units), F.count(units))


def r2_weighted_mean(mean: Column | str, weight: Column | str) -> Column:
    """Aggregate: R2(sum(mean * weight) / sum(weight)) over stored 2-decimal means.

    NULL when the weights sum to 0.
    """
    w = _col(weight)
    return r2_mean_of_hundredths(F.sum(hundredths(mean) * w), F.sum(w))
