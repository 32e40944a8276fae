"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(MICROS_PER_DAY)
    epoch_days = F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def is_later_by(later: Column | str, earlier: Column | str, days: int) -> Column:
    """Return whether ``later`` is more than ``days`` 24-hour periods after ``earlier``."""
    return F.unix_micros(later) - F.unix_micros(earlier) > days * MICROS_PER_DAY
