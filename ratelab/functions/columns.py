"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation. None depends on the session time zone: dates are derived
from epoch days, which are the same everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 604_800
# 1970-01-04, the first Sunday after the epoch, is day 3.
FIRST_SUNDAY_DAY = 3
# Half a week: a rating from Wednesday 12:00 on rounds up to the next Sunday.
HALF_WEEK_SECONDS = 302_400

# The star scale: half-star steps from 0.5 to 5.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# The first "(dddd)" anywhere in a title is its release year.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_date(ts: Column | str) -> Column:
    """Epoch seconds to a timestamp (an instant; shown in the session zone)."""
    return F.timestamp_seconds(_col(ts))


def epoch_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC, floored for times before the epoch."""
    return F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int")


def review_year(ts: Column | str) -> Column:
    """UTC calendar year of an epoch-seconds time."""
    return F.year(F.date_from_unix_date(epoch_day(ts)))


def review_week(ts: Column | str) -> Column:
    """Date of the Sunday 00:00 UTC nearest to the time.

    Weeks are counted from Sunday 1970-01-04; adding half a week before the
    floor rounds to the nearest Sunday, with Wednesday 12:00 rounding up.
    """
    sundays = F.floor((_col(ts) - F.lit(FIRST_SUNDAY_DAY * SECONDS_PER_DAY) + F.lit(HALF_WEEK_SECONDS))
                      / F.lit(SECONDS_PER_WEEK))
    return F.date_from_unix_date((sundays * 7 + FIRST_SUNDAY_DAY).cast("int"))


def release_year(title: Column | str) -> Column:
    """Year from the first "(dddd)" in a title; null when there is none."""
    digits = F.regexp_extract(_col(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def is_star(rating: Column | str) -> Column:
    """True when the value is on the half-star scale 0.5 .. 5."""
    return _col(rating).isin(STAR_VALUES)


def is_whole(rating: Column | str) -> Column:
    """True when the rating is a whole number of stars."""
    r = _col(rating)
    return r == F.floor(r)


def order_key(seed: int, *cols: str) -> Column:
    """Lower-case hex md5 of ``seed:c1:c2:...`` with integers in decimal.

    This is the seeded, partition-independent order used by the splits.
    """
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def null_safe_count_distinct(c: Column | str) -> Column:
    """Exact distinct count in which a null is one more value."""
    col = _col(c)
    return F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))
