"""What the monthly visits of each category looked like at every earlier month end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import EPOCH
from footfall.functions.parse import add_visit_array
from footfall.operators.categories import group_names
from footfall.operators.expand import DAYS_PER_WEEK, in_groups
from footfall.streaming.place_weeks import KEY, newest, usable_weeks

WHOLE = "decimal(38,0)"
SECONDS_PER_DAY = 86400


def _month_of(instant: str):
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int"))
    return F.trunc(day, "month")


def _by_month(visits, start):
    """The used days of a week as one or two entries: month, sum of its visits, number of its days."""
    days = F.slice(visits, 1, DAYS_PER_WEEK)
    following = F.add_months(F.trunc(start, "month"), 1)
    here = F.least(F.size(days), F.date_diff(following, start))

    def entry(month, part):
        total = F.aggregate(part, F.lit(0).cast(WHOLE), lambda s, n: (s + n).cast(WHOLE))
        return F.struct(month.alias("month"), total.alias("visits"), F.size(part).alias("days"))

    return F.array(entry(F.trunc(start, "month"), F.slice(days, 1, here)),
                   entry(following, F.slice(days, here + 1, DAYS_PER_WEEK)))


def monthly_visits_as_known(places: DataFrame, patterns: DataFrame) -> DataFrame:
    """Monthly visits per category as they were known at the end of each month with deliveries.

    One row per as_of (the last day of such a month), category and month:
    visits (null beyond the BIGINT range) and the places that have a count in
    it.  A restated week counts with its older values until the month in which
    the newer ones arrive.

    Each delivered week adds its counts in the month it arrives and takes them
    back in the month it is replaced.  These changes are summed per place and
    then per category; their running totals are the report.  No week is
    repeated for the months in which it stays as it is.
    """
    spark = places.sparkSession
    # At most one value per calendar month.
    delivered = sorted(r.known for r in patterns.select(_month_of("delivered_at").alias("known")).distinct().collect())
    month_ends = F.array(*[F.lit(m) for m in delivered]).cast("array<date>")

    arrived = in_groups(usable_weeks(patterns), places).withColumn("known", _month_of("delivered_at"))
    # The last version of each delivery month; versions of one week lie in one small window.
    versions = newest(arrived, "group_id", by=(*KEY, "known"))
    later = F.lead("known").over(Window.partitionBy(*KEY).orderBy("known"))
    weeks = add_visit_array(versions.withColumn("replaced", later))
    parts = weeks.select("group_id", "place_id", "known", "replaced", F.inline(_by_month(F.col("visits"), F.col("week_start"))))
    nothing = F.lit(0).cast(WHOLE)
    changes = F.array(F.struct(F.col("known").alias("known"), F.col("visits").alias("visits"), F.col("days").alias("days")),
                      F.struct(F.col("replaced").alias("known"), (nothing - F.col("visits")).cast(WHOLE).alias("visits"),
                               (-F.col("days")).alias("days")))
    by_place = (parts.where((F.col("days") > 0) & (F.col("month") >= F.lit(EPOCH)))
                .select("group_id", "place_id", "month", F.inline(changes)).where(F.col("known").isNotNull())
                .groupBy("group_id", "place_id", "month", "known")
                .agg(F.sum("visits").cast(WHOLE).alias("visits"), F.sum("days").alias("days")))
    # A place enters a month with its first day there and leaves it when a restatement takes the last one.
    held = F.sum("days").over(Window.partitionBy("group_id", "place_id", "month").orderBy("known"))
    present = by_place.withColumn("held", held)
    entered = (F.col("held") > 0).cast("int") - (F.col("held") - F.col("days") > 0).cast("int")
    totals = (present.groupBy("group_id", "month", "known")
              .agg(F.sum("visits").cast(WHOLE).alias("visits"), F.sum(entered).alias("places")))
    # At most one row per delivery month in each of these windows.
    so_far = Window.partitionBy("group_id", "month").orderBy("known")
    running = totals.select("group_id", "month", "known", F.lead("known").over(so_far).alias("until"),
                            F.sum("visits").over(so_far).cast(WHOLE).try_cast("bigint").alias("visits"),
                            F.sum("places").over(so_far).alias("places"))
    unchanged = F.filter(month_ends, lambda m: (m >= F.col("known")) & (F.col("until").isNull() | (m < F.col("until"))))
    return (running.where("places > 0").withColumn("as_of", F.explode(unchanged))
            .join(F.broadcast(group_names(spark)), "group_id")
            .select(F.last_day("as_of").alias("as_of"), "category", "month", "visits", "places"))
