"""Numeric expressions shared by the reports and the recommender."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale of the service.
MIN_RATING = 1.0
MAX_RATING = 5.0
# Ids handed to ALS must fit a signed 32-bit integer.
INT32_MIN = -2147483648
INT32_MAX = 2147483647


def round_half_up(x: Column, places: int) -> Column:
    """floor(x * 10^places + 0.5) / 10^places, the rounding the pages show."""
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def is_value(x: Column) -> Column:
    """True for a non-null, non-NaN double."""
    return x.isNotNull() & ~F.isnan(x)


def counted_rating(rating: Column) -> Column:
    """The rating when it takes part in counts and means, else null."""
    return F.when(is_value(rating), rating)


def in_scale(rating: Column, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Rating within [low, high]; NaN and null fail."""
    return is_value(rating) & rating.between(F.lit(low), F.lit(high))


def fits_int32(x: Column) -> Column:
    return x.between(F.lit(INT32_MIN), F.lit(INT32_MAX))


def clamp(x: Column, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    return F.least(F.lit(high), F.greatest(F.lit(low), x))


def epoch_seconds(ts: Column) -> Column:
    """Instant to whole epoch seconds, truncated toward negative infinity."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def utc_wall_clock(ts: Column) -> Column:
    """Instant to the UTC wall-clock time as a timestamp without zone.

    Computed from epoch microseconds, so the session time zone does not
    enter the result.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
