"""Time labels shown next to gifts, as column expressions.

All three labels are computed in the session time zone, which the library
pins to UTC.  Ages are measured in elapsed microseconds, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.to_timestamp(F.lit(value))


def age_micros(ts: Column, as_of) -> Column:
    """Elapsed microseconds from ``ts`` to ``as_of`` (negative for future times)."""
    return F.unix_micros(_ts(as_of)) - F.unix_micros(ts)


def time_ago(ts: Column, as_of) -> Column:
    """Relative age: 'N min ago', 'Nh ago', 'Nd ago', else 'DD Mon YYYY'.

    N is truncated.  A time after ``as_of`` gives minus the minute field of
    its absolute age, so a gift 90 s in the future reads '-1 min ago'.
    """
    age = age_micros(ts, as_of)
    future_minutes = -(F.floor(F.abs(age) / MINUTE_US) % 60)
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(age < 0, F.concat(future_minutes.cast("string"), F.lit(" min ago")))
        .when(age < HOUR_US, F.concat(F.floor(age / MINUTE_US).cast("string"), F.lit(" min ago")))
        .when(age < DAY_US, F.concat(F.floor(age / HOUR_US).cast("string"), F.lit("h ago")))
        .when(age < 7 * DAY_US, F.concat(F.floor(age / DAY_US).cast("string"), F.lit("d ago")))
        .otherwise(F.date_format(ts, "dd MMM yyyy"))
    )


def day_label(ts: Column, as_of) -> Column:
    """'Today, hh:mm AM', 'Yesterday, hh:mm AM' or 'DD Mon, hh:mm AM'.

    Today means less than 24 hours of elapsed time (future times included),
    Yesterday less than 48 hours.
    """
    age = age_micros(ts, as_of)
    clock = F.date_format(ts, "hh:mm a")
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(age < DAY_US, F.concat(F.lit("Today, "), clock))
        .when(age < 2 * DAY_US, F.concat(F.lit("Yesterday, "), clock))
        .otherwise(F.date_format(ts, "dd MMM, hh:mm a"))
    )


def receipt_time(ts: Column) -> Column:
    """Receipt time such as '05 Jan 2026, 12:07 AM'."""
    return F.date_format(ts, "dd MMM yyyy, hh:mm a")
