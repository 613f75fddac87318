"""Visits measured while a store is listed as closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.parse import parse_json_object
from footfall.operators.expand import DAYS_PER_WEEK, in_groups
from footfall.plans.trends import HOURS_PER_DAY, hourly_values

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY
MINUTES_PER_HOUR, MINUTES_PER_DAY = 60, 1440
TIME = r"^(([01]?[0-9]|2[0-3]):[0-5][0-9]|24:00)\z"
WHOLE = "decimal(38,0)"


def _minutes(time: Column) -> Column:
    return (F.substring_index(time, ":", 1).cast("int") * MINUTES_PER_HOUR + F.substring_index(time, ":", -1).cast("int"))


def open_week_hours(text: Column | str) -> Column:
    """The hours of the week (0 is Monday from midnight on) that opening hours touch, else NULL.

    ``text`` is a JSON object from Mon … Sun to lists of [open, close] times
    from 0:00 to 24:00.  Anything else gives NULL; a day that is missing or has
    an empty list is closed.  A range whose close is not later than its open
    ends on the next day, and Sunday's runs into Monday.
    """
    days = F.map_entries(parse_json_object(text, "array<array<string>>"))
    day_number = F.create_map(*[F.lit(x) for i, day in enumerate(WEEKDAYS) for x in (day, i)])

    def is_range(r: Column) -> Column:
        return F.coalesce((F.size(r) == 2) & F.get(r, 0).rlike(TIME) & F.get(r, 1).rlike(TIME), F.lit(False))

    valid = F.forall(days, lambda d: d["key"].isin(*WEEKDAYS) & F.forall(d["value"], is_range))

    def hours(day: Column, r: Column) -> Column:
        opens, closes = _minutes(F.get(r, 0)), _minutes(F.get(r, 1))
        closes = closes + F.when(closes <= opens, MINUTES_PER_DAY).otherwise(0)
        first = F.floor(opens / MINUTES_PER_HOUR).cast("int")
        last = F.ceil(closes / MINUTES_PER_HOUR).cast("int") - 1
        return F.transform(F.sequence(first, last), lambda h: (day * HOURS_PER_DAY + h) % HOURS_PER_WEEK)

    touched = F.flatten(F.transform(days, lambda d: F.flatten(F.transform(
        d["value"], lambda r: hours(F.element_at(day_number, d["key"]), r)))))
    return F.when(valid, F.array_distinct(touched))


def visits_outside_hours(places: DataFrame, patterns: DataFrame) -> DataFrame:
    """Visits of every store, and how many of them fall into hours in which it is listed as closed.

    The newest registry line of a place gives its hours; places without valid
    hours or without hourly counts are left out.  ``share`` is null when there
    are no visits, sums are null beyond the BIGINT range.
    """
    newest_hours = places.groupBy("place_id").agg(F.max_by("open_hours", "record_no").alias("open_hours"))
    hours = newest_hours.select("place_id", open_week_hours("open_hours").alias("open")).where(F.col("open").isNotNull())
    grouped = in_groups(patterns.select("place_id", "range_start", "visits_by_each_hour"), places)
    at = F.weekday("day") * HOURS_PER_DAY + F.col("hour")
    # A place has one row per hour of the week before its hours are joined.
    week = (hourly_values(grouped, "place_id").groupBy("place_id", at.cast("int").alias("at"))
            .agg(F.sum(F.col("visits").cast(WHOLE)).cast(WHOLE).alias("visits")))
    closed = F.when(F.array_contains("open", F.col("at")), 0).otherwise(F.col("visits")).cast(WHOLE)
    sums = (week.join(hours, "place_id").groupBy("place_id")
            .agg(F.sum("visits").cast(WHOLE).alias("visits"), F.sum(closed).cast(WHOLE).alias("outside")))
    share = F.when(F.col("visits") != 0, F.col("outside").cast("double") / F.col("visits").cast("double"))
    return sums.select("place_id", F.col("visits").try_cast("bigint").alias("visits"),
                       F.col("outside").try_cast("bigint").alias("outside"), share.alias("share"))
