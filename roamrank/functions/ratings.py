"""Column expressions for validating and aggregating ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 1.0
MAX_RATING = 5.0
MIN_LIKED = 3.5

# Minimum number of ratings for a destination's mean to be considered reliable.
MIN_SUPPORT = 5

# Exact sums use fixed-point units of 1e-4, with ten more decimal places kept in a second sum.
_UNIT_SCALE = 1e4
_SUBUNIT_SCALE = 1e10


def has_ids() -> Column:
    """Return whether both ``user_id`` and ``dest_id`` are non-null."""
    return F.isnotnull("user_id") & F.isnotnull("dest_id")


def exceeds_int32(col: Column | str) -> Column:
    """Return whether an id is outside the signed 32-bit range."""
    return ~(F.col(col) if isinstance(col, str) else col).between(-(2**31), 2**31 - 1)


def in_range() -> Column:
    """Return whether the rating is in the valid range: false for NaN, null for a null rating."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def is_valid() -> Column:
    """Return whether a row is valid for training: both ids and an in-range rating. Never null."""
    return has_ids() & F.isnotnull("rating") & in_range()


def is_liked() -> Column:
    """Return whether the rating is in range and at least ``MIN_LIKED``."""
    return F.col("rating").between(MIN_LIKED, MAX_RATING)


def finite_rating() -> Column:
    """Return the rating, or null if it is NaN or infinite."""
    return F.when(F.abs("rating") < float("inf"), F.col("rating"))


def exact_sum(weight: Column | int = 1) -> Column:
    """Aggregate function: exact decimal sum of ``rating``, in units of 1e-4.

    Only integer-valued doubles are summed, which is exact in any order and several times faster
    than Spark's decimal type. Each row counts as ``weight`` identical ratings.
    """
    rating = F.col("rating")
    units = F.rint(rating * _UNIT_SCALE)
    subunits = F.rint((rating - units / _UNIT_SCALE) * (_UNIT_SCALE * _SUBUNIT_SCALE))
    return F.sum(units * weight) + F.sum(subunits * weight) / _SUBUNIT_SCALE


def mean_from_sum(total: Column, count: Column) -> Column:
    """Divide an :func:`exact_sum` by ``count`` and round to two decimals, ties away from zero.

    Means of one-decimal ratings often fall exactly on a rounding tie, where a plain average can
    round either way. Scaled to hundredths, such a tie is exactly representable as a double.
    """
    return F.round(F.try_divide(total, count * (_UNIT_SCALE / 100))) / 100


def rounded_mean(weight: Column | int = 1) -> Column:
    """Aggregate function: exact mean of the finite, non-null ``rating`` values, to two decimals."""
    count = F.sum(F.when(F.isnotnull("rating"), weight))
    # The exact sum overflows to NaN only for values too large to have a fractional part.
    return F.nanvl(
        mean_from_sum(exact_sum(weight), count), F.sum(F.col("rating") * weight) / count
    )
