"""How visits change from year to year and through the week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import EPOCH
from footfall.functions.parse import local_start_date, parse_visit_array
from footfall.operators.categories import group_names
from footfall.operators.expand import DAYS_PER_WEEK, in_groups

# 52 whole weeks, so both weeks begin on the same weekday.
YEAR_OF_WEEKS = 364
HOURS_PER_DAY = 24


def same_store_change(places: DataFrame, place_weeks: DataFrame) -> DataFrame:
    """Visits per category and week against the same stores' week a year earlier.

    ``place_weeks`` has one row per place, panel and week.  A store's count is
    the mean over its panels of a full week's visits.  Only stores with both
    counts, the earlier one above zero, take part; each weighs the same in
    ``median_ratio``.
    """
    full = place_weeks.where(F.size("visits") >= DAYS_PER_WEEK)
    week_sum = F.aggregate(F.slice("visits", 1, DAYS_PER_WEEK), F.lit(0.0), lambda total, n: total + n)
    counts = (in_groups(full.select("place_id", "week_start", week_sum.alias("visits")), places)
              .groupBy("group_id", "place_id", "week_start").agg(F.avg("visits").alias("visits")))
    # Each count serves its own week and, as the earlier one, the week a year later.
    nothing = F.lit(None).cast("double")
    roles = F.array(
        F.struct(F.col("week_start").alias("week"), F.col("visits").alias("now"), nothing.alias("before")),
        F.struct(F.date_add("week_start", YEAR_OF_WEEKS).alias("week"), nothing.alias("now"),
                 F.col("visits").alias("before")))
    pairs = (counts.select("group_id", "place_id", F.inline(roles)).groupBy("group_id", "place_id", "week")
             .agg(F.max("now").alias("now"), F.max("before").alias("before"))
             .where("now is not null and before > 0"))
    return (pairs.groupBy("group_id", "week").agg(
                F.count(F.lit(1)).alias("stores"),
                F.median(F.col("now") / F.col("before")).alias("median_ratio"),
                (F.sum("now") / F.sum("before")).alias("total_ratio"))
            .join(F.broadcast(group_names(places.sparkSession)), "group_id")
            .select("category", F.col("week").alias("week_start"), "stores", "median_ratio", "total_ratio"))


def hourly_values(rows: DataFrame, key: str, epoch: dt.date = EPOCH) -> DataFrame:
    """``key``, day, local hour and visits of every value in a full week of hourly counts."""
    hourly = parse_visit_array("visits_by_each_hour")
    rows = rows.select(key, local_start_date("range_start").alias("start"), hourly.alias("hourly"))
    usable = F.col("start").isNotNull() & (F.size("hourly") == DAYS_PER_WEEK * HOURS_PER_DAY)
    values = rows.select(key, "start", F.posexplode(F.when(usable, F.col("hourly"))).alias("at", "visits"))
    day = F.date_add("start", F.floor(F.col("at") / HOURS_PER_DAY).cast("int"))
    return (values.select(key, day.alias("day"), (F.col("at") % HOURS_PER_DAY).alias("hour"), "visits")
            .where(F.col("day") >= F.lit(epoch)))


def hourly_visit_profile(places: DataFrame, patterns: DataFrame, epoch: dt.date = EPOCH) -> DataFrame:
    """Visits by category, year, weekday (1 is Monday) and local hour, with their share of the year.

    Rows whose hourly list is not a full week of integers, or whose start date
    is invalid, give nothing.  Clock changes are ignored.  A sum beyond the
    BIGINT range is NULL.
    """
    rows = in_groups(patterns.select("place_id", "range_start", "visits_by_each_hour"), places)
    sums = (hourly_values(rows, "group_id", epoch)
            .groupBy("group_id", F.year("day").alias("year"), (F.weekday("day") + 1).alias("weekday"), "hour")
            .agg(F.try_sum("visits").alias("visits")))
    # At most one row per hour of the week in each window.
    total = F.sum(F.col("visits").cast("double")).over(Window.partitionBy("group_id", "year"))
    return (sums.withColumn("share", F.when(total != 0, F.col("visits") / total))
            .join(F.broadcast(group_names(places.sparkSession)), "group_id")
            .select("category", "year", "weekday", "hour", "visits", "share"))
