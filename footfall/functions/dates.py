"""Date arithmetic of the daily expansion and of the calendar overlay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day kept in the report and the year every day is laid onto (a leap
# year, so that February 29 has an image).
EPOCH = dt.date(2019, 1, 1)
DISPLAY_YEAR = 2020

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_week_days(days: int = 7) -> Column:
    """Number of days a week row covers under the fixed rule."""
    return F.lit(days).cast("int")


def inclusive_day_count(start_ts: Column | str, end_ts: Column | str) -> Column:
    """``floor(elapsed seconds / 86400) + 1``, as INT; 0 or less when end < start.

    A plain 7-day week covers 8 dates with both ends included, one that loses an
    hour to daylight saving 7.
    """
    elapsed = F.unix_timestamp(_col(end_ts)) - F.unix_timestamp(_col(start_ts))
    return (F.floor(elapsed / F.lit(SECONDS_PER_DAY)) + 1).cast("int")


def date_list(start: Column | str, n_days: Column) -> Column:
    """``start, start+1, …, start+n_days−1``; empty when ``n_days ≤ 0``."""
    d = _col(start)
    return F.when(n_days > 0, F.sequence(d, F.date_add(d, n_days - 1))) \
        .otherwise(F.array().cast("array<date>"))


def fixed_week_dates(start: Column | str, days: int = 7) -> Column:
    """Seven consecutive days starting at the week's local start date."""
    return date_list(start, fixed_week_days(days))


def inclusive_week_dates(start_date: Column | str, start_ts: Column | str,
                         end_ts: Column | str) -> Column:
    """Days from the local start date, as many as the range covers inclusively."""
    return date_list(start_date, inclusive_day_count(start_ts, end_ts))


def day_offset(date: Column | str, epoch: dt.date = EPOCH) -> Column:
    """Signed days from the epoch to the date, negative before it."""
    return F.datediff(_col(date), F.lit(epoch)).cast("int")


def offset_to_date_text(offset: Column | str, epoch: dt.date = EPOCH) -> Column:
    """The epoch plus ``offset`` days written as ``yyyy-MM-dd``."""
    return F.date_format(F.date_add(F.lit(epoch), _col(offset)), "yyyy-MM-dd")


def true_year(date: Column | str) -> Column:
    return F.year(_col(date)).cast("int")


def aligned_date(date: Column | str, display_year: int = DISPLAY_YEAR) -> Column:
    """The same month and day in the display year (which must be a leap year)."""
    if not (display_year % 4 == 0 and (display_year % 100 != 0 or display_year % 400 == 0)):
        raise ValueError("the display year must be a leap year so every date has an image")
    d = _col(date)
    return F.make_date(F.lit(display_year), F.month(d), F.dayofmonth(d))


def zip_dates_visits(dates: Column | str, visits: Column | str) -> Column:
    """Pairs ``(dates[i], visits[i])``, stopping at the shorter array.

    ``arrays_zip`` alone pads the shorter side with NULLs.
    """
    d, v = _col(dates), _col(visits)
    return F.slice(F.arrays_zip(d.alias("date"), v.alias("visits")), 1, F.least(F.size(d), F.size(v)))
