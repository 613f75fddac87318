"""Stores over time and by area: when they stopped reporting, and totals with all subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.parse import parse_json_object
from footfall.operators.categories import group_names
from footfall.operators.expand import DAYS_PER_WEEK, in_groups

WHOLE = "decimal(38,0)"
# log2 of the sketch's registers: a store count is off by 0.8 % in the mean.
REGISTERS = 14


def store_reporting_gaps(place_weeks: DataFrame) -> DataFrame:
    """The periods in which a place stopped reporting and came back.

    ``place_weeks`` has one row per place, panel and week.  A place reports a week
    when any panel does, even with an empty list.  One row per gap of more than
    a week between two reported ones: place_id, gap_start, gap_end, days (both
    ends included), visits_before and visits_after (all counts of the weeks
    around it; null beyond the BIGINT range).
    """
    total = F.aggregate("visits", F.lit(0).cast(WHOLE), lambda s, n: (s + n).cast(WHOLE))
    # The panels of a place are summed first: each place has then one row a week at most.
    weeks = place_weeks.groupBy("place_id", "week_start").agg(F.sum(total).cast(WHOLE).try_cast("bigint").alias("visits"))
    following = Window.partitionBy("place_id").orderBy("week_start")
    gap_start, gap_end = F.date_add("week_start", DAYS_PER_WEEK), F.date_sub("next_start", 1)
    return (weeks.withColumn("next_start", F.lead("week_start").over(following))
            .withColumn("visits_after", F.lead("visits").over(following))
            .where(F.date_diff("next_start", "week_start") > DAYS_PER_WEEK)
            .select("place_id", gap_start.alias("gap_start"), gap_end.alias("gap_end"),
                    (F.date_diff(gap_end, gap_start) + 1).alias("days"), F.col("visits").alias("visits_before"), "visits_after"))


def store_day_counts(place_weeks: DataFrame) -> DataFrame:
    """A place's count on each day: the mean over all its panels and weeks that cover the day."""
    days = place_weeks.select("place_id", "week_start", F.posexplode(F.slice("visits", 1, DAYS_PER_WEEK)).alias("at", "n"))
    return (days.groupBy("place_id", F.date_add("week_start", F.col("at")).alias("visit_date"))
            .agg((F.sum(F.col("n").cast(WHOLE)).cast("double") / F.count("n")).alias("visits")))


def unusual_store_days(place_weeks: DataFrame, weeks: int = 8, least_counts: int = 4, factor: float = 2.0) -> DataFrame:
    """Days with far more or far fewer visits than the same weekday had in the ``weeks`` before.

    A day is unusual when its count is above ``factor`` times the highest of the
    earlier counts, or below the lowest divided by ``factor``.  With fewer than
    ``least_counts`` earlier counts a day isn't judged.
    """
    day = F.unix_date("visit_date")
    # A place's days of one weekday: 52 rows a year.
    before = (Window.partitionBy("place_id", F.weekday("visit_date")).orderBy(day)
              .rangeBetween(-weeks * DAYS_PER_WEEK, -DAYS_PER_WEEK))
    judged = store_day_counts(place_weeks).select(
        "place_id", "visit_date", "visits", F.min("visits").over(before).alias("lowest"),
        F.max("visits").over(before).alias("highest"), F.count("visits").over(before).alias("earlier"))
    unusual = (F.col("visits") > factor * F.col("highest")) | (factor * F.col("visits") < F.col("lowest"))
    return judged.where((F.col("earlier") >= least_counts) & unusual).drop("earlier")


def store_visit_forecast(places: DataFrame, place_weeks: DataFrame, first_day: dt.date, days: int = 28,
                         history_days: int = 56) -> DataFrame:
    """Expected visits of every store on each of the ``days`` from ``first_day`` on.

    The forecast of a day is the median of the store's counts on that weekday in
    the ``history_days`` before ``first_day``, or of all its counts then if that
    weekday has none.  It is never below zero.  A store without a count in that
    time has no forecast; counts from ``first_day`` on are not looked at.
    """
    begin = first_day - dt.timedelta(days=history_days)
    weeks = place_weeks.where(F.col("week_start").between(F.lit(begin - dt.timedelta(days=DAYS_PER_WEEK)), F.lit(first_day)))
    counts = store_day_counts(weeks).where((F.col("visit_date") >= F.lit(begin)) & (F.col("visit_date") < F.lit(first_day)))
    on = F.weekday("visit_date")
    # One aggregation gives a store's median of each weekday and, as a last one, of all days.
    medians = (in_groups(counts, places).groupBy("place_id")
               .agg(F.array(*[F.median(F.when(on == i, F.col("visits"))) for i in range(DAYS_PER_WEEK)]).alias("usual"),
                    F.median("visits").alias("any_day")))
    ahead = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))
    expected = F.coalesce(F.get("usual", F.weekday("visit_date")), F.col("any_day"))
    return (medians.withColumn("visit_date", F.explode(ahead))
            .select("place_id", "visit_date", F.greatest(expected, F.lit(0.0)).alias("forecast")))


def store_trade_areas(places: DataFrame, patterns: DataFrame) -> DataFrame:
    """Home blocks of each store's visitors, and how few of them send half of the visitors.

    Rows whose ``visitor_home_blocks`` is not a JSON object of whole numbers
    from 0 on give nothing.  The visitors of a block are summed over all weeks.
    """
    counts = parse_json_object("visitor_home_blocks", "bigint")
    rows = in_groups(patterns.select("place_id", "visitor_home_blocks"), places).select("place_id", counts.alias("counts"))
    valid = F.forall(F.map_values("counts"), lambda n: n >= 0)
    blocks = (rows.select("place_id", F.explode(F.when(valid, F.col("counts"))).alias("block", "n"))
              .groupBy("place_id", "block").agg(F.sum(F.col("n").cast(WHOLE)).cast(WHOLE).alias("n")).where("n > 0"))
    # Equally large blocks are one row from here on, so a place with very many blocks stays small.
    sizes = blocks.groupBy("place_id", "n").agg(F.count(F.lit(1)).alias("blocks"))
    place = Window.partitionBy("place_id")
    sent = (F.col("n") * F.col("blocks")).cast(WHOLE)
    ranked = sizes.select("place_id", "n", "blocks", sent.alias("sent"), F.sum(sent).over(place).cast(WHOLE).alias("visitors"),
                          F.sum(sent).over(place.orderBy(F.desc("n"))).cast(WHOLE).alias("reached"))
    # What the larger blocks leave of the first half, in blocks of this size, rounded up.
    needed = F.expr("(visitors - 2 * (reached - sent) + 2 * n - 1) div (2 * n)")
    needed = F.least(F.col("blocks"), F.greatest(F.lit(0), needed))
    return (ranked.groupBy("place_id")
            .agg(F.sum("blocks").alias("blocks"), F.first("visitors").try_cast("bigint").alias("visitors"),
                 F.sum(needed).alias("core_blocks")))


def visits_by_area(places: DataFrame, daily: DataFrame) -> DataFrame:
    """Visits and reporting stores by area, category and year, with all subtotals.

    ``daily`` has place_id, group_id, visit_date and visits.  ``level`` is city,
    region or all; an area's rows are per category and for all (null), and each
    of these per year and for all (null).  Stores are counted by sketches that
    merge from level to level, so one that reports in two years counts once.
    """
    area = F.max_by(F.struct("region", "city"), "record_no")
    areas = places.groupBy("place_id").agg(area.alias("area")).select("place_id", "area.*")
    # A place's days become one row a year before anything is joined.
    years = (daily.groupBy("place_id", "group_id", F.year("visit_date").alias("year"))
             .agg(F.sum(F.col("visits").cast(WHOLE)).alias("visits")))
    cells = (years.join(areas, "place_id").groupBy("region", "city", "group_id", "year")
             .agg(F.sum("visits").alias("visits"), F.hll_sketch_agg("place_id", REGISTERS).alias("stores")))
    keys = [F.col(c) for c in ("region", "city", "group_id", "year")]
    region, city, group, year = keys
    sets = [[*where, *kind, *when] for where in ([region, city], [region], []) for kind in ([group], []) for when in ([year], [])]
    level = F.when(F.grouping("city") == 0, "city").when(F.grouping("region") == 0, "region").otherwise("all")
    return (cells.groupingSets(sets, *keys)
            .agg(level.alias("level"), F.sum("visits").cast(WHOLE).try_cast("bigint").alias("visits"),
                 F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("stores"))
            .join(F.broadcast(group_names(places.sparkSession)), "group_id", "left")
            .select("level", "region", "city", "category", "year", "visits", "stores"))
